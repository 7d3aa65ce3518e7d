"""Synthetic conversation data and test helpers."""

import hashlib
from collections import defaultdict

from tests.llm.corpus import random_text
from tests.support import make_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

EDGE_CASE_TURNS = [
    *[
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 2, "assistant", "Because!\t\v\n"),
    ],
    *[
        (2, None, None, None),
        (2, None, "user", ""),
        (2, 5, "", "風と共に \U0001f600."),
        (2, 9, "admin", " \f"),
    ],
    *[
        (3, 0, "user", "Why?"),
        (3, 0, "user", "Why?"),
        (3, 0, "assistant", "Why?"),
        (3, 4, "agent", "So."),
    ],
    *[
        (4, None, "User", "Cut off"),
        (5, -3, "user", f"{random_text(1, 50_000)}."),
        (5, 1, "assistant", "\N{NO-BREAK SPACE}"),
    ],
    *[(6, 0, "a:b", "c"), (7, 0, "a", "b:c"), (None, 0, "user", "Lost.")],
    *[(-(2**63), 0, "system", "Be brief."), (2**63 - 1, 0, "system", "Be brief.")],
]


def turns(spark, rows):
    return make_df(spark, TURN_SCHEMA, rows)


def ids(spark, values):
    return make_df(spark, "conv_id long", zip(values))


def group_by_conversation(rows, conv_ids=()):
    """Map each non-null conversation ID to its sorted ``(turn, role, text)`` tuples."""
    grouped = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    grouped.pop(None, None)
    return {
        key: sorted(group, key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
        for key, group in grouped.items()
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
