"""Synthetic documents generated from random syllables, and related test helpers."""

import random
import re

from tests.support import make_df

DOC_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu é ß ñ".split()


def random_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").encode().lower().decode())


EDGE_CASE_DOCS = [
    (0, None),
    (1, ""),
    (2, " \t\n\r\n\v\f "),
    (3, "one"),
    (4, "Two\N{NO-BREAK SPACE}joined  WORDS\n"),
    (
        5,
        "ÉCOLE Straße ΟΔΟΣ. İi e\N{COMBINING ACUTE ACCENT}, 風と共に \U0001f600 don't <|endoftext|> \x00 #$%",
    ),
    (6, random_text(6, 80)),
    (6, random_text(6, 80)),
    (6, random_text(7, 70)),
    (None, random_text(8, 60)),
    (None, None),
    (-(2**63), random_text(9, 55)),
    (2**63 - 1, random_text(9, 55)),
    (10, "echo " * 300),
    (11, "\n".join(random_text(line, 40) for line in range(100, 500))),
    (12, "x" * 5000),
]


def documents(spark, rows):
    return make_df(spark, DOC_SCHEMA, rows)


def add_conflicting_columns(df, *names):
    """Add columns whose names collide with those an operator uses or require quoting."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in ("row", "key", "a.b", *names))
    )


def sort_by_id(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
