"""Test conversation repair on synthetic turns against brute force and a search that tracks full edit scripts."""

import heapq
import random
import re
from itertools import count, pairwise

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmine.llm import conversations, queries
from shelfmine.llm.conversation_repair import repair_conversations
from shelfmine.llm.hirschberg import (
    END_MARKER,
    ROW_KINDS,
    START,
    EditCosts,
    compose_steps,
    find_optimal_states,
    build_row_steps,
)
from shelfmine.workspace import materialize
from tests.llm.chats import EDGE_CASE_TURNS, group_by_conversation, ids, sha256, turns
from tests.llm.corpus import add_conflicting_columns
from tests.support import sort_rows, collect_rows, fetch_sql_rows

VALID_ROLE_PATTERN = regex.compile("(s?(ua)+)?")


def reference_edits(rows, costs=EditCosts(), every_audit=False):
    """Return ``(cost, audit, repaired)`` for ``(role, text, defect)`` rows using uniform-cost search.

    The result is the first valid edit script (``audit``) in cost order. Unless ``every_audit`` is set, only the
    first candidate to reach each (row position, last role) state is expanded.
    """
    queue = [(0, "", 0, 0, [])]
    visited = set()
    tiebreaker = count(1)
    while True:
        cost, audit, _, pos, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, *_ in repaired)
        if not VALID_ROLE_PATTERN.fullmatch(initials, partial=True) or (
            (pos, initials[-1:]) in visited and not every_audit
        ):
            continue
        if pos == len(rows) and VALID_ROLE_PATTERN.fullmatch(initials):
            return cost, audit, repaired
        visited.add((pos, initials[-1:]))
        edits = [
            (costs.insert, "I", [(role, "", "I", None)])
            for role in ("user", "assistant")
        ]
        for role, text, defect in rows[pos : pos + 1]:
            edits.append((costs.delete, "D", []))
            if defect in "-t":
                penalty = costs.truncated * (defect == "t")
                edits.append((penalty, "K", [(role, text, "K", pos)]))
                edits += [
                    (costs.rerole + penalty, "R", [(new_role, text, "R", pos)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit, added in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    next(tiebreaker),
                    pos + (edit != "I"),
                    repaired + added,
                ),
            )


def reference_repair(rows, conv_ids=(), costs=EditCosts()):
    """Return the expected report rows, including checksums, and the expected repaired turns."""
    report, all_turns = [], []
    for conv_id, conv_turns in group_by_conversation(rows, conv_ids).items():
        defects, seen = "", set()
        for _, role, text in conv_turns:
            non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
            defects += (
                "b"
                if not non_whitespace
                else (
                    "d"
                    if (role, text) in seen
                    else "-" if non_whitespace[-1] in ".!?" else "t"
                )
            )
            seen.add((role, text))
        turn_numbers = {turn for turn, *_ in conv_turns} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_invalid_transitions = sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(conv_turns)
        )
        cost, audit, repaired = reference_edits(
            [(*row[1:], defect) for row, defect in zip(conv_turns, defects)], costs
        )
        checksum = sha256("\n".join(f"{role}:{text}" for role, text, *_ in repaired))
        report.append(
            (
                conv_id,
                gaps,
                *map(defects.count, "bdt"),
                n_invalid_transitions,
                cost,
                audit,
                checksum,
            )
        )
        all_turns += [
            (conv_id, n, *row, None if pos is None else conv_turns[pos][0])
            for n, (*row, pos) in enumerate(repaired)
        ]
    return sort_rows(report), sort_rows(all_turns)


def outcome(repair):
    return collect_rows(
        repair.report().join(repair.checksums(), "conv_id")
    ), collect_rows(repair.turns())


def random_turns(seed, sizes):
    rng = random.Random(seed)
    return [
        (
            conv_id,
            rng.choice([None, *range(size + 3)]),
            rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]),
            rng.choice(
                [
                    "",
                    f"cut {rng.randrange(size)}",
                    *[f"Said {rng.randrange(size)}."] * 6,
                ]
            ),
        )
        for conv_id, size in enumerate(sizes, start=100)
        for _ in range(size)
    ]


COSTS = st.builds(
    EditCosts,
    st.integers(1, 3),
    st.integers(1, 3),
    st.integers(1, 5),
    st.integers(0, 2),
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(ROW_KINDS), max_size=5), COSTS | st.just(EditCosts()))
def test_audit_has_minimum_cost_and_breaks_ties_lexicographically(kinds, costs):
    steps = [build_row_steps(costs)[kind] for kind in [*kinds, END_MARKER]]
    state_pairs = pairwise([START, *find_optimal_states(steps, START, START), START])
    transitions = [
        step[source][target] for step, (source, target) in zip(steps, state_pairs)
    ]
    expected = reference_edits(
        [(initial, "", defect) for initial, defect in kinds], costs, every_audit=True
    )
    assert (
        sum(t.cost for t in transitions),
        "".join(t.audit for t in transitions),
    ) == expected[:2]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sampled_from(ROW_KINDS), max_size=40), COSTS, st.integers(1, 9))
def test_segment_boundary_states_match_row_level_states(kinds, costs, length):
    steps_by_kind = build_row_steps(costs)
    steps = [steps_by_kind[kind] for kind in [*kinds, END_MARKER]]
    segments = [
        compose_steps(steps[start : start + length])
        for start in range(0, len(steps), length)
    ]
    assert (
        find_optimal_states(segments, START, START)
        == find_optimal_states(steps, START, START)[length - 1 :: length]
    )


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Hi."),
        ("user", "A?"),
        ("user", "A?"),
        ("user", "B."),
        ("user", "C?"),
        ("assistant", "D"),
    ]
    repair = repair_conversations(
        turns(spark, [(1, 2 * i, *row) for i, row in enumerate(messages)])
    )
    assert collect_rows(repair.report()) == [(1, 5, 0, 1, 1, 3, 7, "KDDKRD")]
    assert collect_rows(repair.turns(), "turn", "role", "text") == [
        (0, *messages[0]),
        (1, *messages[3]),
        (2, "assistant", "C?"),
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=3, delete=3, insert=1, truncated=0)]
)
def test_edge_case_and_random_conversations_match_reference(spark, costs):
    rows = EDGE_CASE_TURNS + random_turns(1, [*range(1, 12)] * 10)
    conv_ids = [1, 50, 50, None]
    turns_df = add_conflicting_columns(
        turns(spark, rows), "turns", "segment", "item", "cost", "audit"
    )
    assert outcome(
        repair_conversations(turns_df, ids(spark, conv_ids), costs)
    ) == reference_repair(rows, conv_ids, costs)


def test_duplicate_rows_are_split_into_full_segments(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", 10)
    unsplit_df, split_df, _ = conversations.segment_conversations(
        materialize(turns(spark, [(1, 0, "user", "Again.")] * 995))
    )
    assert unsplit_df.isEmpty()
    assert collect_rows(split_df, "segment", F.size("turns")) == [
        *((segment, 10) for segment in range(99)),
        (99, 5),
    ]


def test_gap_count_is_null_on_long_overflow(spark):
    rows = [(1, -(2**63), "user", "A?"), (1, 2**63 - 1, "assistant", "B.")]
    assert collect_rows(
        repair_conversations(turns(spark, rows)).report(), "gaps", "audit"
    ) == [(None, "KK")]


def test_empty_input_and_invalid_costs(spark):
    assert outcome(repair_conversations(turns(spark, []))) == ([], [])
    with pytest.raises(ValueError, match="must cost at least 1"):
        EditCosts(insert=0)


def test_sample_conversations_match_reference(spark, sample_dir):
    expected = reference_repair(
        fetch_sql_rows(
            sample_dir, "SELECT conv_id, turn, role, text FROM conversations"
        )
    )[1]
    assert collect_rows(queries.repaired_turns(spark, sample_dir)) == expected
