"""All-pairs search for near-duplicate 64-bit fingerprints, using their Hamming distances to fixed pivots.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on the
distance between them. A set can therefore be split at a threshold distance from a pivot without separating any close
pair, provided that fingerprints just past the threshold are replicated to both sides. Each task splits its cell by one
pivot at a time. The remaining pairs are pruned by the largest difference between their rows in a pivot distance table,
and the resulting candidates are verified by exact Hamming distance.

Because the two sides overlap, splitting a whole corpus this way would cause superlinear replication. Spark therefore
first partitions the fingerprints into task-sized cells by subsets of their bits ("parts"). By the pigeonhole principle,
with ``max_distance + 1`` parts a close pair matches exactly on at least one of them.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmine.llm.arrays import (
    lengths_to_offsets,
    get_list_offsets,
    offsets_to_row_indices,
    splitmix64,
    iter_slices_by_size,
)
from shelfmine.operators.skew import salted_join
from shelfmine.workspace import materialize

PIVOTS = splitmix64(np.arange(32))
# Maximum size and target fill factor of the cells that Spark builds. Tasks split them down to `LEAF_SIZE` members.
MAX_CELL_SIZE, FILL = 4096, 0.75
LEAF_SIZE = 64
# A split is only worthwhile if the standard deviation of the distances exceeds this multiple of the sides' overlap.
MIN_SPREAD = 1.5
MEMBERS_PER_BATCH = 1 << 13


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as the graph of all pairs within ``max_distance`` bits."""
    return cells(distinct_fingerprints, max_distance).mapInArrow(
        partial(_link_cells, max_distance=max_distance), "a long, b long"
    )


def cells(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Group fingerprints into lists of at most `MAX_CELL_SIZE` ``members``, so that every close pair shares a list.

    The first pass hashes each part into only as many cells as that size requires. A cell that is still oversized holds
    a large cluster of near duplicates and is split by exact part value. This terminates because each pass leaves fewer
    varying bits.
    """
    members = distinct_fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("cell")
    )
    finished = []
    part_value = F.col("part").bitwiseAND(F.col("fingerprint"))
    split_key = F.pmod(
        F.xxhash64(part_value), F.ceil(F.col("size") / (FILL * MAX_CELL_SIZE))
    )
    while True:
        plans = materialize(_plan_cell_splits(members, max_distance))
        with_plans = salted_join(
            members, plans, ["cell"], ["fingerprint"], size="size", how="inner"
        )
        finished.append(with_plans.filter(F.isnull("parts")))
        if plans.filter(F.isnotnull("parts")).isEmpty():
            by_cell = reduce(DataFrame.union, finished).groupBy("cell")
            return by_cell.agg(F.collect_list("fingerprint").alias("members")).select(
                "members"
            )
        reassigned = with_plans.withColumn("part", F.explode("parts")).withColumn(
            "cell", F.xxhash64("cell", "part", split_key)
        )
        members = materialize(reassigned.select("fingerprint", "cell"))
        split_key = part_value


def split_cells_by_pivots(
    fingerprints: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split cells by each pivot in turn. Return the row index and new cell id of every member of the resulting cells."""
    rows = np.arange(len(fingerprints))
    for pivot in PIVOTS[1:]:
        sizes = np.maximum(np.bincount(cell_ids), 1)
        if sizes.max(initial=0) <= LEAF_SIZE:
            break
        distances = np.bitwise_count(fingerprints[rows] ^ pivot).astype(float)
        mean, mean_square = (
            np.bincount(cell_ids, distances**power) / sizes for power in (1, 2)
        )
        should_split = (sizes > LEAF_SIZE) & (
            mean_square - mean**2 > (MIN_SPREAD * max_distance) ** 2
        )
        margins = (
            distances
            - np.where(should_split, np.floor(mean - max_distance / 2) + 1, np.inf)[
                cell_ids
            ]
        )
        is_near, is_far, cell_ids = (
            margins < max_distance,
            margins >= 0,
            lengths_to_offsets(1 + should_split)[cell_ids],
        )
        rows, cell_ids = np.append(rows[is_near], rows[is_far]), np.append(
            cell_ids[is_near], cell_ids[is_far] + 1
        )
    return rows, cell_ids


def iter_candidate_pairs(
    fingerprints: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-cell pairs whose distances to every pivot differ by at most ``max_distance``.

    Each cell is sorted by distance to the first pivot, so pairs ruled out by that pivot are never generated.
    """
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)
    sort_keys = cell_ids * 256 + pivot_distances[:, 0]
    order = np.argsort(sort_keys)
    pivot_distances = pivot_distances[order]
    sort_keys = sort_keys[order]
    left = np.arange(len(fingerprints))
    for step in range(1, len(fingerprints)):
        left = left[left + step < len(fingerprints)]
        left = left[sort_keys[left + step] - sort_keys[left] <= max_distance]
        if not len(left):
            return
        candidates = left[
            np.abs(pivot_distances[left] - pivot_distances[left + step]).max(axis=1)
            <= max_distance
        ]
        yield order[candidates], order[candidates + step]


def _plan_cell_splits(members: DataFrame, max_distance: int) -> DataFrame:
    """Return ``cell, size`` for non-singleton cells. Oversized cells also get ``parts``, masks of their varying bits."""
    varying_mask = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    cell_stats = (
        members.groupBy("cell")
        .agg(F.count("*").alias("size"), varying_mask.alias("varying"))
        .filter("size > 1")
    )
    varying_bits = F.filter(
        F.lit(np.int64(1) << np.arange(64)),
        lambda bit: bit.bitwiseAND(F.col("varying")) != 0,
    )

    def build_part_mask(part_index: Column) -> Column:
        part_bits = F.filter(
            varying_bits, lambda _, index: index % (max_distance + 1) == part_index
        )
        return F.aggregate(
            part_bits, F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    part_masks = F.transform(F.sequence(F.lit(0), F.lit(max_distance)), build_part_mask)
    is_oversized = F.col("size") > max(MAX_CELL_SIZE, 2**max_distance)
    return cell_stats.select(
        "cell", "size", F.when(is_oversized, part_masks).alias("parts")
    )


def _link_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest for each cell: at most one edge per member, with the connectivity of its close pairs."""
    for batch in batches:
        for block in iter_slices_by_size(
            np.diff(get_list_offsets(batch["members"])), MEMBERS_PER_BATCH
        ):
            member_lists = batch["members"][block]
            signed_fingerprints = member_lists.flatten().to_numpy()
            rows, cell_ids = split_cells_by_pivots(
                signed_fingerprints.view(np.uint64),
                offsets_to_row_indices(get_list_offsets(member_lists)),
                max_distance,
            )
            fingerprints = signed_fingerprints.view(np.uint64)[rows]
            roots = np.arange(len(signed_fingerprints))
            for left, right in iter_candidate_pairs(
                fingerprints, cell_ids, max_distance
            ):
                is_match = (
                    np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                    <= max_distance
                )
                _union_sets(roots, rows[left[is_match]], rows[right[is_match]])
            has_edge = signed_fingerprints != signed_fingerprints[roots]
            yield pa.record_batch(
                {
                    "a": signed_fingerprints[has_edge],
                    "b": signed_fingerprints[roots[has_edge]],
                }
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, compressing paths so that every element points directly to its root."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
