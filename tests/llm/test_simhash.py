"""Test SimHash fingerprints, near-duplicate pairs and connected components against a brute-force reference."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfmine.llm import pivots, queries, simhash
from shelfmine.llm.pivots import split_cells_by_pivots, iter_candidate_pairs
from shelfmine.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    split_lowercase_words,
    random_text,
    add_conflicting_columns,
)
from tests.support import make_df, sort_rows, collect_rows, fetch_sql_rows


def reference_fingerprint(text):
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(docs, max_distance):
    """Compute ``doc_id, fingerprint, component_id`` rows from ``doc_id, fingerprint`` rows by comparing all pairs."""
    components = {value: {value} for _, value in docs}
    for left, right in itertools.combinations(components, 2):
        if (left ^ right).bit_count() <= max_distance and right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    docs_with_id = [doc for doc in docs if doc[0] is not None]
    return sort_rows(
        (
            *doc,
            min(
                (
                    doc_id
                    for doc_id, value in docs_with_id
                    if value in components[doc[1]]
                ),
                default=None,
            ),
        )
        for doc in docs
    )


def to_unsigned_rows(rows):
    return sort_rows(
        (doc_id, value % 2**64, component) for doc_id, value, component in rows
    )


def random_fingerprint_cluster(rng, size, max_bit_flips):
    centre = rng.getrandbits(64)
    return [
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips)))
        for _ in range(size)
    ]


def random_near_duplicate_fingerprints(count):
    """Generate distinct, uniformly spread fingerprints, most with a near duplicate within Hamming distance 4."""
    rng = random.Random(count)
    return np.unique(
        np.array(
            [
                value
                for _ in range(count)
                for value in random_fingerprint_cluster(rng, 2, 2)
            ],
            np.uint64,
        )
    )


def shared_cell_matrix(cells, size):
    """Return a boolean matrix marking the pairs of rows that share a cell."""
    matrix = np.zeros((size, size), bool)
    for rows in cells:
        matrix[np.ix_(rows, rows)] = True
    return matrix | np.eye(size, dtype=bool)


LONG_TEXT = random_text(20, 3000)
NEAR_DUPLICATES = [(100 + i, f"{LONG_TEXT} {random_text(i, i)}") for i in range(12)] + [
    (50, LONG_TEXT.replace("b", "B"))
]


def test_finds_and_drops_near_duplicates_with_edge_cases(spark):
    rows = EDGE_CASE_DOCS + NEAR_DUPLICATES
    docs = add_conflicting_columns(
        documents(spark, rows), "fingerprint", "copy", "leader"
    )
    expected = reference_components(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows], 2
    )
    assert len({value for _, value, component in expected if component == 50}) > 2
    assert to_unsigned_rows(collect_rows(find_near_duplicates(docs))) == expected

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    representatives = {
        (doc_id, value) for doc_id, value, component in expected if doc_id == component
    }
    assert sort_rows(
        (row.doc_id, reference_fingerprint(row.text))
        for row in deduplicated_df.collect()
    ) == sort_rows(representatives)


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_splitting_oversized_cells_preserves_components(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(pivots, "MAX_CELL_SIZE", 90)
    monkeypatch.setattr(simhash, "fingerprint", lambda text, _: text.cast("long"))
    rng = random.Random(max_distance)
    values = [
        *random_fingerprint_cluster(rng, 400, 5),
        *random_fingerprint_cluster(rng, 30, 3),
        *(rng.getrandbits(64) for _ in range(50)),
        2**63,
        2**64 - 1,
    ]
    docs = documents(
        spark,
        [
            (doc_id, str((value + 2**63) % 2**64 - 2**63))
            for doc_id, value in enumerate(values)
        ],
    )
    components_df = find_near_duplicates(docs, max_distance=max_distance)
    assert to_unsigned_rows(collect_rows(components_df)) == reference_components(
        list(enumerate(values)), max_distance
    )


def test_no_cell_exceeds_max_size(spark, monkeypatch):
    monkeypatch.setattr(pivots, "MAX_CELL_SIZE", 128)
    max_size_df = pivots.cells(spark.range(2000).toDF("fingerprint"), 2).agg(
        F.max(F.size("members"))
    )
    assert max_size_df.first()[0] <= 128


@pytest.mark.parametrize("count", [300, 1500])
def test_cells_cover_all_close_pairs_with_threefold_replication(
    spark, monkeypatch, count
):
    monkeypatch.setattr(pivots, "MAX_CELL_SIZE", 400)
    values = random_near_duplicate_fingerprints(count)
    cell_rows = pivots.cells(
        make_df(spark, "fingerprint long", zip(values.view(np.int64).tolist())), 2
    ).collect()
    cells = [
        np.searchsorted(values, np.array(row.members).view(np.uint64))
        for row in cell_rows
    ]
    assert max(map(len, cells)) <= 400 and sum(map(len, cells)) == 3 * len(values)
    assert shared_cell_matrix(cells, len(values))[
        np.bitwise_count(values[:, None] ^ values) <= 2
    ].all()


def test_in_task_cell_splits_preserve_all_close_pairs():
    values = random_near_duplicate_fingerprints(1500)
    rows, cell_ids = split_cells_by_pivots(values, np.zeros(len(values), int), 2)
    shares_cell = shared_cell_matrix(
        [rows[cell_ids == cell_id] for cell_id in np.unique(cell_ids)], len(values)
    )
    assert np.bincount(cell_ids).max() <= pivots.LEAF_SIZE
    assert (
        shares_cell[np.bitwise_count(values[:, None] ^ values) <= 2].all()
        and shares_cell.mean() < 0.1
    )


@pytest.mark.parametrize("max_distance", [1, 2])
def test_components_with_scattered_fingerprints_and_dense_cluster(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(pivots, "MAX_CELL_SIZE", 150)
    monkeypatch.setattr(simhash, "fingerprint", lambda text, _: text.cast("long"))
    values = [
        *random_near_duplicate_fingerprints(400).tolist(),
        *random_fingerprint_cluster(random.Random(5), 250, 3),
    ]
    docs = documents(
        spark,
        [
            (doc_id, str((value + 2**63) % 2**64 - 2**63))
            for doc_id, value in enumerate(values)
        ],
    )
    components_df = find_near_duplicates(docs, max_distance=max_distance)
    assert to_unsigned_rows(collect_rows(components_df)) == reference_components(
        list(enumerate(values)), max_distance
    )


def test_pivot_filter_keeps_all_close_pairs_and_prunes_most_others():
    values = np.unique(
        np.array(random_fingerprint_cluster(random.Random(1), 500, 6), np.uint64)
    )
    candidate_pairs = {
        frozenset(pair)
        for batch in iter_candidate_pairs(values, np.zeros(len(values), int), 2)
        for pair in zip(*batch)
    }
    close_pairs = {
        frozenset(pair)
        for pair in np.argwhere(
            np.triu(np.bitwise_count(values[:, None] ^ values) <= 2, 1)
        )
    }
    assert close_pairs <= candidate_pairs
    assert len(candidate_pairs - close_pairs) < 0.01 * len(values) ** 2 / 2


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_sample_components_match_reference(spark, sample_dir):
    fingerprints = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in fetch_sql_rows(
            sample_dir, "SELECT doc_id, text FROM documents"
        )
    ]
    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in reference_components(fingerprints, 2)
    ]
    assert collect_rows(queries.simhash_components(spark, sample_dir)) == expected
