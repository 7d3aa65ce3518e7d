"""Passes over tile groups match ungrouped passes and shuffle only the terms shared between groups."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import RDD

from shelfmine.topics import em, passes, teams, tiles
from shelfmine.topics.model import TopicModel, extract_model_vectors, with_model_id
from shelfmine.topics.priors import Dirichlet
from shelfmine.workspace import materialize
from tests.support import COUNT_SCHEMA, make_df
from tests.test_topic_fitting import assert_same_model

LINE_TERM_COUNTS = [
    (f"d{line}", term, 1 + line % 3)
    for line in range(90)
    for term in ("sea", "sky", f"rare{line}")
]


@pytest.fixture
def grid(spark, monkeypatch):
    """A grid of three tiles in two tile groups."""
    for name, value in {"CELLS_PER_TILE": 90, "MIN_SPREAD": 2, "TEAMS": 2}.items():
        monkeypatch.setattr(tiles, name, value)
    with tiles.build_grid(make_df(spark, COUNT_SCHEMA, LINE_TERM_COUNTS)).for_models(
        [3]
    ) as model_grid:
        yield model_grid


def fit_grid_model(grid, **options):
    state = em.fit(
        grid,
        em.init_random_state(grid, seed=1),
        em.TrainingPhase(Dirichlet(), 2, 0),
        **options,
    )
    return TopicModel(
        materialize(
            with_model_id(extract_model_vectors(grid, state, Dirichlet()), "topics")
        )
    )


def test_grouped_fit_shuffles_only_shared_terms_and_matches_ungrouped_fit(
    grid, monkeypatch
):
    shuffled_rows = grid.tiles.sparkSession.sparkContext.accumulator(0)
    original_partition_by = RDD.partitionBy

    def count_shuffled_rows(record):
        shuffled_rows.add(
            len(record[1][2]["values"]) if isinstance(record[1], tuple) else 0
        )
        return record

    monkeypatch.setattr(
        RDD,
        "partitionBy",
        lambda rdd, *args: original_partition_by(rdd.map(count_shuffled_rows), *args),
    )
    grouped_model = fit_grid_model(grid)
    # In each of the three passes, one group sends its rows for the two shared terms and receives them back.
    assert shuffled_rows.value == 3 * 2 * 2
    monkeypatch.setattr(em, "iterate", passes.iterate)
    assert_same_model(fit_grid_model(grid), grouped_model)


def test_grouped_fit_retains_one_checkpoint_and_cleans_up(spark, grid, monkeypatch):
    monkeypatch.setattr(passes, "PASSES_PER_STATE", 1)
    monkeypatch.setattr(teams, "PASSES_PER_CHECKPOINT", 1)
    sc, persisted_counts = spark.sparkContext, []

    def get_persisted():
        return {
            *Path(urlparse(sc.getCheckpointDir()).path).iterdir(),
            *sc._jsc.getPersistentRDDs(),
        }

    initial_state = passes.store(em.init_random_state(grid, seed=1))
    baseline = get_persisted()
    em.fit(
        grid,
        initial_state,
        em.TrainingPhase(Dirichlet(), 2, 0),
        on_state=lambda _: persisted_counts.append(len(get_persisted() - baseline)),
    )
    # Three persisted items at a time: the cached tiles, the cached state and its checkpoint.
    assert persisted_counts == [3, 3, 3] and not get_persisted() - baseline


@pytest.mark.parametrize(
    "count, topics, expected", [(8, 10, 8), (30, 10, 10), (176, 10, 22), (60, 75, 30)]
)
def test_tile_group_size_increases_before_group_count(count, topics, expected):
    assert tiles.count_tile_groups(count, topics) == expected
