"""Repair conversations so that user and assistant turns alternate, after at most one system message.

Spark classifies each row's fault and applies the edits. Only a two-character code per row is passed to the search in
`hirschberg`. For a long conversation, each segment is first reduced to a single step and the search runs over those
steps. This fixes the state at every segment boundary, so the segments can be solved independently with the same result
as a single search over all rows.
"""

import json
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmine.functions.numeric import collect_ordered_list
from shelfmine.llm.conversations import (
    SEGMENT_KEY,
    segment_conversations,
    normalize_turns,
    sha256_by_key,
    turn_digest,
)
from shelfmine.llm.hirschberg import (
    END_MARKER,
    START,
    EditCosts,
    Step,
    compose_steps,
    find_optimal_states,
    build_row_steps,
)
from shelfmine.workspace import stage

FAULT_TYPES = ("blank", "duplicate", "truncated")
METRIC_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")
VALID_ROLE_PAIRS = ("su", "ua", "au")
WHITESPACE = " \t\n\v\f\r"
SENTENCE_TERMINATORS = (".", "!", "?")


@dataclass(frozen=True)
class RepairResult:
    """Repaired conversations, stored as ``segments`` with their `METRIC_COLUMNS`, ``audit`` and ``repaired`` turns."""

    segments: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired rows as ``conv_id, turn, role, text, edit, source_turn``, renumbered from 0."""
        preceding = (
            Window.partitionBy("conv_id")
            .orderBy("segment")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        split_df = self.segments.filter("n_segments > 1")
        offsets = split_df.select(
            *SEGMENT_KEY, F.sum("n_repaired").over(preceding).alias("offset")
        )
        with_offsets = self.segments.filter("n_segments = 1").unionByName(
            split_df.join(offsets, SEGMENT_KEY), True
        )
        exploded = with_offsets.select("conv_id", "offset", F.posexplode("repaired"))
        return exploded.select(
            "conv_id", (F.zeroifnull("offset") + F.col("pos")).alias("turn"), "col.*"
        )

    def report(self) -> DataFrame:
        """Return the repair metrics for each conversation.

        These are the ``gaps`` in its turn numbers, the row count per fault type, the number of ``illegal`` adjacent
        role pairs, the repair ``cost`` and the ``audit`` string, which lists the first letter of every edit in order.
        """
        audit = F.array_join(collect_ordered_list("audit", by="segment"), "").alias(
            "audit"
        )
        return self.segments.groupBy("conv_id").agg(
            *(F.sum(n).try_cast("long").alias(n) for n in METRIC_COLUMNS), audit
        )

    def checksums(self) -> DataFrame:
        """Return ``conv_id, sha256`` per repaired conversation, serialized as newline-separated ``role:text``."""
        text = F.array_join(
            F.transform(
                "repaired", lambda turn: F.concat_ws(":", turn.role, turn.text)
            ),
            "\n",
        )
        split_df = self.segments.filter("n_segments > 1")
        chunks = split_df.filter("n_repaired > 0").select(
            *SEGMENT_KEY, text.alias("text")
        )
        split_hashes = split_df.filter("segment = 0").join(
            sha256_by_key(chunks, "conv_id", ["segment"], "\n"), "conv_id", "left"
        )
        whole_hashes = self.segments.filter("n_segments = 1").select(
            "conv_id", F.sha2(text, 256).alias("sha256")
        )
        return whole_hashes.union(
            split_hashes.select("conv_id", F.coalesce("sha256", F.sha2(F.lit(""), 256)))
        )


def repair_conversations(
    turns: DataFrame, conv_ids: DataFrame | None = None, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Apply the minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    Each row is assigned the first fault that applies: *blank* if it contains only whitespace, *duplicate* if its role
    and text occurred earlier, *truncated* if it does not end with a sentence terminator. Blank and duplicate rows are
    always deleted. The available edits are to Keep, Rerole or Delete a row and to Insert an empty one. Ties in cost are
    broken by the lexicographically smallest audit string.

    Rows are ordered by ``turn``, nulls first, then by role and text; a repeated row is a duplicate. Null roles and
    texts are treated as empty, and rows with a null ``conv_id`` are dropped. Texts and conversations may have any
    length; ``gaps`` is null if it overflows a long. IDs in ``conv_ids`` that have no rows are reported as empty
    conversations with no faults. Empty input produces empty output. Other columns are ignored.
    """
    whole_df, split_df, segment_length = segment_conversations(
        normalize_turns(turns), conv_ids
    )
    messages = F.transform("turns", lambda turn: turn.dropFields("turn"))
    is_new = F.transform(
        "said", lambda message, pos: F.array_position("said", message) > pos
    )
    classified = _classify_faults(
        whole_df.withColumn("said", messages).withColumn("is_new", is_new),
        F.get("turns", -1),
    )
    segments = classified.withColumns({"entry": F.lit(START), "exit": F.lit(START)})
    if split_df is not None:
        classified = _classify_faults(
            _add_segment_context(split_df, segment_length), F.col("before")
        )
        boundary_states = _find_boundary_states(
            classified.select(*SEGMENT_KEY, "n_segments", "steps"),
            costs,
            segment_length,
        )
        segments = segments.unionByName(classified.join(boundary_states, SEGMENT_KEY))
    return RepairResult(stage(_apply_edits(segments, costs)))


def _add_segment_context(segments: DataFrame, segment_length: int) -> DataFrame:
    """Add cross-segment context: ``is_new`` flags first occurrences, ``before`` is the previous segment's last turn."""
    exploded = segments.select(
        *SEGMENT_KEY, F.posexplode("turns").alias("place", "turn")
    )
    first_occurrences = exploded.groupBy(
        "conv_id", turn_digest(F.col("turn.role"), F.col("turn.text"))
    ).agg(F.min(F.col("segment") * segment_length + F.col("place")).alias("number"))
    new_positions = first_occurrences.groupBy(
        "conv_id", F.expr(f"number DIV {segment_length} AS segment")
    ).agg(
        F.collect_list((F.col("number") % segment_length).cast("int")).alias(
            "new_places"
        )
    )
    last_turn = F.try_element_at("turns", F.lit(-1)).dropFields("text").alias("before")
    previous_turns = segments.select(
        "conv_id", (F.col("segment") + 1).alias("segment"), last_turn
    )
    is_new = F.transform(
        "turns",
        lambda _, pos: F.array_contains(F.coalesce("new_places", F.array()), pos),
    )
    return (
        segments.join(new_positions, SEGMENT_KEY, "left")
        .join(previous_turns, SEGMENT_KEY, "left")
        .withColumn("is_new", is_new)
    )


def _classify_faults(segments: DataFrame, preceding_turn: Column) -> DataFrame:
    """Return each segment with its fault counts and its row kind codes as ``steps``."""

    def role_initial(turn: Column) -> Column:
        return F.substring(turn.role, 1, 1)

    def classify_turn(turn: Column, is_new: Column) -> Column:
        last_char = F.substring(F.rtrim(turn.text, F.lit(WHITESPACE)), -1, 1)
        fault = (
            F.when(last_char == "", "b")
            .when(~is_new, "d")
            .when(last_char.isin(*SENTENCE_TERMINATORS), "-")
            .otherwise("t")
        )
        return F.concat(
            F.when(role_initial(turn).isin(*"sua"), role_initial(turn)).otherwise("?"),
            fault,
        )

    def get_previous(field: str, pos: Column) -> Column:
        return F.when(pos == 0, preceding_turn[field]).otherwise(
            F.get("turns", pos - 1)[field]
        )

    def gap_size(turn: Column, pos: Column) -> Column:
        return F.greatest(
            turn.turn.cast("decimal(20)") - get_previous("turn", pos) - 1, F.lit(0)
        )

    def is_illegal(turn: Column, pos: Column) -> Column:
        return ~F.concat(
            F.substring(get_previous("role", pos), 1, 1), role_initial(turn)
        ).isin(*VALID_ROLE_PAIRS)

    def count_faults(fault: str) -> Column:
        return F.size(F.filter("kinds", lambda kind: kind.endswith(fault[0]))).alias(
            fault
        )

    is_last = F.col("segment") == F.col("n_segments") - 1
    return segments.withColumn(
        "kinds", F.zip_with("turns", "is_new", classify_turn)
    ).select(
        *SEGMENT_KEY,
        "n_segments",
        "turns",
        F.aggregate(
            F.transform("turns", gap_size),
            F.lit(0).cast("decimal(38)"),
            lambda acc, x: acc + x,
        ).alias("gaps"),
        *map(count_faults, FAULT_TYPES),
        F.size(F.filter("turns", is_illegal)).alias("illegal"),
        F.when(is_last, F.array_append("kinds", END_MARKER))
        .otherwise(F.col("kinds"))
        .alias("steps"),
    )


def _find_boundary_states(
    segments: DataFrame, costs: EditCosts, segment_length: int
) -> DataFrame:
    """Return ``conv_id, segment, entry, exit``: each segment's entry and exit states in the optimal repair.

    Each segment is reduced to one step. The steps are grouped ``segment_length`` at a time and solved recursively as
    the segments of a shorter conversation.
    """
    steps_by_kind = build_row_steps(costs)

    def parse_steps(steps: list[str]) -> list[Step]:
        return [steps_by_kind.get(step) or json.loads(step) for step in steps]

    @F.arrow_udf("string")
    def summarize(steps: pa.Array) -> pa.Array:
        return pa.array(
            [json.dumps(compose_steps(parse_steps(row))) for row in steps.to_pylist()],
            pa.string(),
        )

    @F.arrow_udf("array<struct<entry int, exit int>>")
    def find_state_pairs(
        steps: pa.Array, entries: pa.Array, exits: pa.Array
    ) -> pa.Array:
        rows = zip(steps.to_pylist(), entries.to_pylist(), exits.to_pylist())
        pairs = [
            list(
                pairwise(
                    [start, *find_optimal_states(parse_steps(row), start, end), end]
                )
            )
            for row, start, end in rows
        ]
        return pa.array(
            pairs, pa.list_(pa.struct({"entry": pa.int32(), "exit": pa.int32()}))
        )

    summaries = segments.withColumnRenamed("segment", "part").withColumn(
        "step", summarize("steps")
    )
    group_cols = F.expr(f"part DIV {segment_length} AS segment"), F.ceil(
        F.col("n_segments") / segment_length
    ).alias("n_segments")
    groups = stage(
        summaries.groupBy("conv_id", *group_cols).agg(
            collect_ordered_list("step", by="part").alias("steps")
        )
    )
    with_states = groups.filter("n_segments = 1").withColumns(
        {"entry": F.lit(START), "exit": F.lit(START)}
    )
    if not (split_df := groups.filter("n_segments > 1")).isEmpty():
        with_states = with_states.unionByName(
            split_df.join(
                _find_boundary_states(split_df, costs, segment_length), SEGMENT_KEY
            )
        )
    exploded = with_states.select(
        *SEGMENT_KEY, F.posexplode(find_state_pairs("steps", "entry", "exit"))
    )
    return exploded.select(
        "conv_id",
        (F.col("segment") * segment_length + F.col("pos")).alias("segment"),
        "col.*",
    )


def _apply_edits(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Find and apply the optimal edits for segments with known ``entry`` and ``exit`` states."""
    steps_by_kind = build_row_steps(costs)

    def solve(problem: str) -> tuple[int, list[tuple[str, str | None, int]]]:
        start, end, *kinds = problem.split()
        steps = [steps_by_kind[kind] for kind in kinds]
        state_pairs = pairwise(
            [int(start), *find_optimal_states(steps, int(start), int(end)), int(end)]
        )
        paths = [
            step[from_state][to_state]
            for step, (from_state, to_state) in zip(steps, state_pairs)
        ]
        edits = [
            (*edit, pos)
            for pos, path in enumerate(paths)
            for edit in zip(path.audit, path.roles)
        ]
        return sum(path.cost for path in paths), edits

    @F.arrow_udf("cost long, edits array<struct<edit string, role string, place int>>")
    def find_optimal_edits(problems: pa.Array) -> pa.Array:
        edits_type = pa.list_(
            pa.struct({"edit": pa.string(), "role": pa.string(), "place": pa.int32()})
        )
        # Most conversations are short and share the same row kinds, so solve each distinct problem only once.
        encoded = problems.dictionary_encode()
        solutions = pa.array(
            map(solve, encoded.dictionary.to_pylist()),
            pa.struct({"cost": pa.int64(), "edits": edits_type}),
        )
        return solutions.take(encoded.indices)

    def apply_edit(edit: Column) -> Column:
        source = F.when(edit.edit != "I", F.get("turns", edit.place))
        role = F.coalesce(edit.role, source.role).alias("role")
        text = F.coalesce(source.text, F.lit("")).alias("text")
        return F.struct(
            role, text, edit.edit.alias("edit"), source.turn.alias("source_turn")
        )

    solved = segments.withColumn(
        "best", find_optimal_edits(F.concat_ws(" ", "entry", "exit", "steps"))
    )
    non_delete_edits = F.filter("edits", lambda edit: edit.edit != "D")
    return solved.select("*", "best.*").select(
        *SEGMENT_KEY,
        "n_segments",
        *METRIC_COLUMNS,
        F.array_join("edits.edit", "").alias("audit"),
        F.size(non_delete_edits).alias("n_repaired"),
        F.transform(non_delete_edits, apply_edit).alias("repaired"),
    )
