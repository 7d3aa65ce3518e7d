"""Term banding assigns rare terms to a few tile groups, reducing shared terms without changing the fitted model."""

from collections import Counter
from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from shelfmine.topics import bands, fitting, tiles
from tests.support import COUNT_SCHEMA, make_df, collect_rows
from tests.test_topic_fitting import assert_same_model

_WORDS = np.exp(np.random.default_rng(1).uniform(0, 8, (24, 500))).astype(int)
_COUNTS = Counter(
    (f"d{book}" if book else None, f"w{word}")
    for book, words in enumerate(_WORDS)
    for word in words
)
BOOK_TERM_COUNTS = [(*cell, n) for cell, n in _COUNTS.items()]


def test_banding_halves_shared_members_for_long_documents(spark, monkeypatch):
    monkeypatch.setattr(tiles, "CELLS_PER_TILE", len(BOOK_TERM_COUNTS) // 7)

    def count_duplicate_members(**options):
        members = tiles.build_grid(
            make_df(spark, COUNT_SCHEMA, BOOK_TERM_COUNTS), **options
        ).tiles.select(F.explode("members"))
        return members.count() - members.distinct().count()

    assert count_duplicate_members(banded_for=3) < count_duplicate_members() / 2


def test_banded_fit_matches_single_tile_fit(spark, monkeypatch):
    monkeypatch.setattr(fitting, "START", replace(fitting.START, iterations=2))
    counts = make_df(spark, COUNT_SCHEMA, BOOK_TERM_COUNTS)
    band_plans = []
    single_tile_model = fitting.fit_lda(counts, 3, seed=1, iterations=3)
    for name, value in {
        "CELLS_PER_TILE": len(BOOK_TERM_COUNTS) // 6 - 1,
        "MIN_SPREAD": 2,
        "TEAMS": 4,
    }.items():
        monkeypatch.setattr(tiles, name, value)
    monkeypatch.setattr(
        tiles,
        "term_bands",
        lambda *args: band_plans.append(bands.term_bands(*args)) or band_plans[0],
    )
    banded_model = fitting.fit_lda(counts, 3, seed=1, iterations=3)
    assert band_plans[0].select("first_team").distinct().count() > 1
    assert_same_model(single_tile_model, banded_model)
    assert collect_rows(
        banded_model.documents(), "document", "doc_length"
    ) == collect_rows(single_tile_model.documents(), "document", "doc_length")


def test_banding_is_skipped_for_short_documents_and_oversized_tile_groups(monkeypatch):
    terms = np.array([10, 100, 1000, 10_000])
    cells = np.full(4, 40_000)
    assert bands.find_band_boundaries(terms, cells, 2000, teams=4, topics=10) == [
        (0, 0),
        (2, 2),
        (3, 3),
        (4, 4),
    ]
    assert bands.find_band_boundaries(terms, cells, 40_000, teams=4, topics=10) == [
        (0, 0),
        (4, 4),
    ]
    monkeypatch.setattr(bands, "MAX_TEAM_VALUES", 1000)
    assert bands.find_band_boundaries(terms, cells, 2000, teams=4, topics=10) == [
        (0, 0),
        (4, 4),
    ]
