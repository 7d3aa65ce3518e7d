"""Multi-tile fits keep shuffle and storage volume low without changing the fitted models."""

import io
import pickle
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfmine.topics import bundles, fitting, packing, passes, teams, tiles
from tests.support import COUNT_SCHEMA, make_df, collect_rows
from tests.test_bands import BOOK_TERM_COUNTS
from tests.test_topic_fitting import interrupt_after_version


@pytest.fixture
def counts(spark, monkeypatch):
    """Term counts that span four tiles in two tile groups, with a shortened initialization phase."""
    for name, value in {
        "CELLS_PER_TILE": len(BOOK_TERM_COUNTS) // 4 + 1,
        "MIN_SPREAD": 2,
        "TEAMS": 2,
    }.items():
        monkeypatch.setattr(tiles, name, value)
    monkeypatch.setattr(fitting, "START", replace(fitting.START, iterations=2))
    return make_df(spark, COUNT_SCHEMA, BOOK_TERM_COUNTS)


def test_checkpoint_has_unique_members_and_resumes_to_same_model(
    spark, counts, tmp_path, monkeypatch
):
    def fit(**options):
        return set(
            fitting.fit_lda(counts, 3, seed=1, iterations=2, **options)
            .probabilities()
            .collect()
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        written_versions = interrupt_after_version(patch, 1)
        fit(progress_dir=tmp_path)
    # One write for the entire initialization phase, then one for the first iteration.
    assert written_versions == [1, 1]
    checkpoint_df = spark.read.parquet(f"{tmp_path}/*/*").filter(
        "NOT done AND members IS NOT NULL"
    )
    members = np.concatenate(
        [
            np.load(io.BytesIO(payload))
            for payload, in collect_rows(checkpoint_df, "members")
        ]
    )
    assert len(members) == len(set(members)) and sum(members >= 0) == len(
        {term for _, term, _ in BOOK_TERM_COUNTS}
    )
    written_versions = interrupt_after_version(monkeypatch, 3)
    assert fit(progress_dir=tmp_path) == fit() and written_versions == [2, 3]


def test_fit_continues_from_initialization_without_writing_its_state(
    counts, monkeypatch
):
    def fit(**options):
        return set(
            fitting.fit_variational_lda(counts, 3, seed=1, iterations=2, **options)
            .probabilities()
            .collect()
        )

    writes, original_write = [], passes.write_state
    monkeypatch.setattr(
        passes,
        "write_state",
        lambda *args: writes.append(args[1]) or original_write(*args),
    )
    untraced_result = fit()
    assert writes == [1]
    assert untraced_result == fit(on_trace=lambda _: None)


def collect_grid_cells(grid):
    cells = grid.tiles.select(
        "*",
        F.inline(F.arrays_zip("documents", "terms", "counts")).alias(
            "row", "column", "n"
        ),
    )
    named_cells = cells.select(
        "corpus", F.get("document_names", "row"), F.get("term_names", "column"), "n"
    )
    return sorted(map(tuple, named_cells.collect()), key=repr)


def test_cells_are_shuffled_to_tiles_in_few_rows(counts, monkeypatch):
    shuffled_dfs, original_placed = [], tiles._placed
    monkeypatch.setattr(
        tiles,
        "_placed",
        lambda df, *args: shuffled_dfs.append(df) or original_placed(df, *args),
    )
    grid = tiles.build_grid(counts.coalesce(2))
    assert (
        sum(df.count() for df in shuffled_dfs if "member" not in df.columns)
        <= 2 * grid.most_tiles
    )
    assert collect_grid_cells(grid) == sorted(
        ((0, *cell) for cell in BOOK_TERM_COUNTS), key=repr
    )


def test_bundling_preserves_edge_case_cells_across_large_and_small_corpora(
    spark, counts, monkeypatch
):
    monkeypatch.setattr(bundles, "MAX_LOOSE_BYTES", 1)
    edge_cases = [
        (None, None, 1),
        ("", "", 2**40),
        ("海", "é" * 5000, 3),
        ("d1", None, 4),
        ("d1", None, 4),
    ]
    cells = [
        (book, *cell)
        for book, book_cells in {
            -1: BOOK_TERM_COUNTS + edge_cases,
            2: edge_cases,
            3: BOOK_TERM_COUNTS,
        }.items()
        for cell in book_cells
    ]
    grid = tiles.build_grid(make_df(spark, f"book int, {COUNT_SCHEMA}", cells), "book")
    assert collect_grid_cells(grid) == sorted(cells, key=repr)


def test_routes_are_computed_without_joining_on_names(counts, monkeypatch):
    monkeypatch.setattr(
        tiles, "salted_join", lambda *_, **__: pytest.fail("Names were joined.")
    )
    routes = defaultdict(list)
    for tile in tiles.build_grid(counts).tiles.orderBy("tile").collect():
        for term, *route in zip(
            tile.term_names,
            tile.members,
            tile.owned,
            tile.homes,
            tile.holders,
            strict=True,
        ):
            routes[term].append((tile.tile, *route))
    for term_id, term in enumerate(sorted({term for _, term, _ in BOOK_TERM_COUNTS})):
        tile_ids, members, owned, homes, holders = zip(*routes[term])
        assert set(members) == {term_id} and set(holders) == {len(tile_ids)}
        assert (
            owned[0]
            and sum(owned) == 1
            and len(set(homes)) == 1
            and homes[0] in tile_ids
        )


def test_counts_sent_between_tile_groups_compress_losslessly_by_a_third():
    rng = np.random.default_rng(1)
    members = np.append(-(2**62), np.cumsum(rng.integers(1, 40, 9999)))
    sums = passes.TileSums(
        members, rng.dirichlet([0.5] * 5, 10_000) * rng.zipf(2, (10_000, 1))
    )
    sender, receiver = (
        teams._TileGroup({}, group_id, 2, group_id) for group_id in range(2)
    )
    payload = pickle.dumps(sender.record(passes.PART, 0, sums, to=1))
    assert len(payload) < 2 / 3 * (members.nbytes + sums.values.nbytes)
    received = teams._group_by_kind(receiver, [pickle.loads(payload)], [passes.PART])[
        passes.PART
    ][0]
    assert (
        received.members.tolist() == members.tolist()
        and received.values.tobytes() == sums.values.tobytes()
    )


@pytest.mark.parametrize("shape", [(0, 3), (4, 0), (1, 1), (50, 1), (50, 2), (3, 300)])
@pytest.mark.parametrize("order", "CF")
def test_packing_round_trip_is_bit_exact(shape, order):
    values = np.random.default_rng(1).choice(
        [0.0, -0.0, 5e-324, 1e-100, 1 / 3, -7.5, 1e300, np.inf, np.nan], shape
    )
    with np.errstate(invalid="ignore"):
        restored = packing.unpack_counts(*packing.pack_counts(values.copy(order)))
    assert restored.shape == shape and restored.tobytes() == values.tobytes()


def test_pass_messages_deduplicate_rows_losslessly():
    rng = np.random.default_rng(1)
    distinct_rows = np.vstack(
        [rng.random((300, 62)), np.full((3, 62), [[0.0], [-0.0], [np.nan]])]
    )
    sums = passes.TileSums(
        np.arange(5000), distinct_rows[rng.integers(len(distinct_rows), size=5000)]
    )
    key = pa.table({name: [1] for name in tiles.MODEL_COLUMNS})
    messages = passes._rows(
        key, sums, [(passes.PART, 0, 0, sums.members, sums.values, {})]
    )
    assert messages["values"].nbytes < sums.values.nbytes / 10
    received = passes._read_messages(messages, passes.PART)[0]
    assert (
        received.values.shape == sums.values.shape
        and received.values.tobytes() == sums.values.tobytes()
    )
