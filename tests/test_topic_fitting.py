"""Tests for topic model fitting on synthetic corpora with known topics."""

import math
from collections import Counter
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfmine.sources.versions import VersionStore
from shelfmine.topics import em, fitting, inference, passes, priors, tiles
from shelfmine.topics.fitting import fit_correlated_topics, fit_lda, fit_lda_per_group
from shelfmine.topics.inference import infer_mixtures
from shelfmine.topics.model import TopicModel
from shelfmine.topics.priors import (
    INITIAL_CONCENTRATION,
    Dirichlet,
    concentration_moments,
)
from tests.support import (
    COUNT_SCHEMA,
    assert_same_rows,
    make_df,
    collect_rows,
    settings,
)

THEMES = "abc"


def generate_topic_counts(mixtures, length=60, seed=0):
    """Sample (document, term, count) rows from three 20-word themes, given one theme mixture per document."""
    rng = np.random.default_rng(seed)
    cells = Counter(
        (f"d{document}", f"{THEMES[theme]}{rng.integers(20)}")
        for document, mixture in enumerate(mixtures)
        for theme in rng.choice(3, size=length, p=mixture)
    )
    return [(document, term, n) for (document, term), n in cells.items()]


CELLS = generate_topic_counts(
    [np.roll([0.9, 0.05, 0.05], document) for document in range(120)]
)


@pytest.fixture
def counts(spark):
    return make_df(spark, COUNT_SCHEMA, CELLS)


def matrix_to_tile(matrix, num_topics):
    """Convert a dense document-term matrix to a single tile."""
    (num_documents, num_terms), nonzero_indices = matrix.shape, np.nonzero(matrix)
    members = np.arange(num_terms), np.ones(num_terms, bool), np.ones(num_terms, bool)
    return tiles.Tile(
        *nonzero_indices,
        matrix[nonzero_indices],
        matrix.sum(axis=1),
        np.ones(num_documents),
        *members,
        num_topics,
    )


def vectors(model, matrix):
    return {
        item: np.array(vector)
        for item, vector in model.matrix(matrix).select("item", "vector").collect()
    }


def match_topics_to_themes(model):
    """Return the theme letters of each topic's top ten terms; a single letter means they all share a theme."""
    beta = vectors(model, "beta")
    top_terms_by_topic = [
        sorted(beta, key=lambda term: -beta[term][topic])[:10] for topic in range(3)
    ]
    return [
        "".join({term[0] for term in top_terms}) for top_terms in top_terms_by_topic
    ]


def interrupt_after_version(monkeypatch, max_version):
    """Record the checkpoint versions a fit writes, raising InterruptedError for any above ``max_version``."""
    written_versions = []
    original_write = VersionStore.write

    def write_or_interrupt(store, version, df, **options):
        if "shelfmine-" not in store.new_folder(version):
            if version > max_version:
                raise InterruptedError
            written_versions.append(version)
        return original_write(store, version, df, **options)

    monkeypatch.setattr(VersionStore, "write", write_or_interrupt)
    return written_versions


def test_lda_recovers_true_topics_deterministically(counts):
    model = fit_lda(counts, 3, seed=1)
    assert sorted(match_topics_to_themes(model)) == list(THEMES)
    assert sum(vectors(model, "beta").values()) == pytest.approx(np.ones(3), abs=1e-12)
    assert all(
        gamma.sum() == pytest.approx(1) and gamma.max() > 0.6
        for gamma in vectors(model, "gamma").values()
    )

    probabilities = collect_rows(model.probabilities())
    assert probabilities == collect_rows(
        fit_lda(
            counts.orderBy(F.desc("term")).repartition(5), 3, seed=1
        ).probabilities()
    )
    assert probabilities != collect_rows(fit_lda(counts, 3, seed=2).probabilities())


@pytest.mark.parametrize("planted_concentration", [0.3, 12.0])
def test_estimated_concentration_maximises_likelihood(planted_concentration):
    rng = np.random.default_rng(2)
    lengths = [1, *rng.integers(2, 200, size=999)]
    topic_counts = rng.multinomial(
        lengths, rng.dirichlet([planted_concentration / 3] * 3, size=1000)
    )

    def log_likelihood(concentration):
        topic_sum = sum(
            math.lgamma(n + concentration / 3) - math.lgamma(concentration / 3)
            for n in topic_counts.ravel()
        )
        return topic_sum - sum(
            math.lgamma(n + concentration) - math.lgamma(concentration) for n in lengths
        )

    estimate = INITIAL_CONCENTRATION
    for _ in range(500):
        estimate = np.divide(*concentration_moments(topic_counts, estimate / 3))
    assert estimate == pytest.approx(planted_concentration, rel=0.1)
    assert log_likelihood(estimate) > max(
        log_likelihood(estimate * 0.999), log_likelihood(estimate * 1.001)
    )


def test_estimated_concentration_does_not_oversmooth_short_single_topic_documents(
    spark,
):
    counts_df = make_df(
        spark,
        COUNT_SCHEMA,
        generate_topic_counts(
            [np.roll([1, 0, 0], document) for document in range(120)], length=20
        ),
    )
    estimated_model, fixed_model = (
        fit_lda(counts_df, 3, seed=1, concentration=concentration)
        for concentration in (None, 5.0)
    )
    assert (
        min(gamma.max() for gamma in vectors(estimated_model, "gamma").values()) > 0.95
    )
    # Term smoothing assigns an expected count of about 0.01 to the other two topics.
    assert (
        19.98
        < 25 * max(gamma.max() for gamma in vectors(fixed_model, "gamma").values())
        - 5 / 3
        < 20
    )


def test_lda_recovers_topics_from_few_very_long_documents(spark):
    book_cells = generate_topic_counts(
        [np.roll([0.9, 0.05, 0.05], book) for book in range(3)], length=5000
    )
    skewed_cells = [
        (document, term, n * (200 if document == "d0" else 20))
        for document, term, n in book_cells
    ]
    assert sorted(
        match_topics_to_themes(
            fit_lda(make_df(spark, COUNT_SCHEMA, skewed_cells), 3, seed=1)
        )
    ) == list(THEMES)


OVERSIZED_DOC_COUNTS = [
    ("giant", f"a{word}", 10**7 if word < 20 else 1) for word in range(1500)
]


@pytest.fixture
def short_start(monkeypatch):
    monkeypatch.setattr(fitting, "START", replace(fitting.START, iterations=2))


def assert_same_model(
    expected_model, actual_model, matrices=("beta", "gamma", "trace")
):
    for matrix in matrices:
        expected, actual = vectors(expected_model, matrix), vectors(
            actual_model, matrix
        )
        assert expected.keys() == actual.keys()
        assert all(
            actual[item] == pytest.approx(expected[item], rel=1e-8) for item in expected
        )


def test_every_iteration_preserves_total_token_count(spark, monkeypatch):
    monkeypatch.setattr(tiles, "CELLS_PER_TILE", 1000)
    monkeypatch.setattr(passes, "PASSES_PER_STATE", 1)
    totals = []

    def sum_document_and_term_counts(tile, sums):
        owned_counts = sums.values.sum(axis=1) * tile.owned
        side_totals = [
            owned_counts[: tile.split].sum() + sums.own[0].sum(),
            owned_counts[tile.split :].sum(),
        ]
        return pa.table({"side": ["documents", "terms"], "n": side_totals})

    def record_totals(state):
        tile_totals_df = passes.map_tiles(
            grid, state, sum_document_and_term_counts, "side string, n double"
        )
        totals.extend(
            total
            for *_, total in tile_totals_df.groupBy("topics", "side").sum("n").collect()
        )

    with tiles.build_grid(
        make_df(spark, COUNT_SCHEMA, CELLS + OVERSIZED_DOC_COUNTS)
    ).for_models([5, 34, 75]) as grid:
        warmup_state = em.fit(
            grid,
            em.init_random_state(grid, seed=1),
            replace(fitting.START, iterations=2),
            on_state=record_totals,
        )
        em.fit(
            grid,
            em.reset_for_next_phase(warmup_state),
            em.TrainingPhase(Dirichlet(), 3, 0),
            on_state=record_totals,
        )
    assert totals == pytest.approx(
        [sum(n for *_, n in CELLS + OVERSIZED_DOC_COUNTS)] * ((3 + 4) * 3 * 2),
        rel=1e-12,
    )


def test_lda_is_invariant_to_tiling_and_grouped_fitting(
    spark, monkeypatch, short_start
):
    corpora = {
        1: CELLS + OVERSIZED_DOC_COUNTS[20:],
        2: [(name, term, 1) for name in "xy" for term in "ab"],
        3: [("z", "a", 1)],
    }
    standalone_models = {
        book: fit_lda(
            make_df(spark, COUNT_SCHEMA, corpora[book]), 4 - book, seed=1, iterations=8
        )
        for book in (1, 2)
    }
    monkeypatch.setattr(tiles, "CELLS_PER_TILE", 100)
    book_counts_df = make_df(
        spark,
        f"{COUNT_SCHEMA}, book int",
        [(*cell, book) for book in corpora for cell in corpora[book]],
    )
    grouped_model = fit_lda_per_group(
        book_counts_df, "book", max_topics=3, seed=1, iterations=8
    )
    # The second model has nothing to learn, so it stops early while the first keeps iterating.
    assert collect_rows(grouped_model.trace().groupBy("model_id").count()) == [
        (1, 8),
        (2, 5),
    ]
    for book, model in standalone_models.items():
        assert_same_model(
            model, TopicModel(grouped_model.vectors.filter(F.col("model_id") == book))
        )
    lengths = collect_rows(
        grouped_model.documents().filter("document = 'giant'"), "doc_length"
    )
    assert lengths == [(1480,)] * 3


def test_correlated_model_is_invariant_to_tiling_and_partitioning(
    spark, counts, monkeypatch
):
    single_tile_model = fit_correlated_topics(counts, 3, seed=1, iterations=3)
    monkeypatch.setattr(tiles, "CELLS_PER_TILE", 100)
    monkeypatch.setattr(passes, "FAN_IN", 7)
    model = fit_correlated_topics(counts, 3, seed=1, iterations=3)
    assert_same_model(
        single_tile_model, model, ["beta", "gamma", "trace", "mean", "covariance"]
    )
    assert sum(vectors(model, "beta").values()) == pytest.approx(np.ones(3), abs=1e-12)
    row_counts = dict(model.vectors.groupBy("matrix").count().collect())
    assert row_counts == dict(
        beta=60, gamma=120, mean=1, covariance=3, trace=1, assigned=1, alpha=1
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        repartitioned_model = fit_correlated_topics(
            counts.repartition(5), 3, seed=1, iterations=3
        )
    assert collect_rows(model.probabilities()) == collect_rows(
        repartitioned_model.probabilities()
    )


def test_empty_blocks_and_tiles_do_not_change_model(spark, monkeypatch, short_start):
    counts = make_df(
        spark, COUNT_SCHEMA, [("x", "sea", 2), ("y", "sky", 1), ("y", "sea", 4)]
    )
    single_tile_model = fit_lda(counts, 2, seed=1, iterations=2)
    monkeypatch.setattr(tiles, "CELLS_PER_TILE", 1)
    monkeypatch.setattr(tiles, "MIN_SPREAD", 16)
    assert_same_model(single_tile_model, fit_lda(counts, 2, seed=1, iterations=2))


def test_expected_counts_match_dense_computation(monkeypatch):
    monkeypatch.setattr(tiles, "CELLS_PER_BATCH", 7)
    rng = np.random.default_rng(1)
    matrix = rng.integers(1, 9, (30, 40)) * (
        rng.random((30, 40)) < np.linspace(0, 0.4, 30)[:, None]
    )
    theta = rng.random((30, 4))
    beta = rng.random((40, 4))
    joint = theta[:, None] * beta
    expected_counts = matrix[:, :, None] * joint / joint.sum(axis=2, keepdims=True)
    by_document, by_term, log_likelihood = matrix_to_tile(matrix, 4).expect(theta, beta)
    assert by_document == pytest.approx(
        expected_counts.sum(axis=1)
    ) and by_term == pytest.approx(expected_counts.sum(axis=0))
    assert log_likelihood == pytest.approx(np.sum(matrix * np.log(joint.sum(axis=2))))


@pytest.mark.parametrize(
    "prior",
    [priors.Dirichlet(), priors.VariationalDirichlet(), priors.LogisticNormal()],
)
def test_mixtures_are_invariant_to_batch_size(monkeypatch, prior):
    rng = np.random.default_rng(1)
    tile = matrix_to_tile(rng.poisson(np.linspace(0.3, 3, 50)[:, None], (50, 30)), 4)
    infer_args = (
        tile,
        rng.dirichlet([0.3] * 30, 4).T,
        np.empty((0, 4)),
        rng.exponential(5, (50, 4)),
        priors.EMPTY_MOMENTS,
    )
    baseline = prior.infer(*infer_args)
    monkeypatch.setattr(priors, "COUNTS_PER_BATCH", 12)
    monkeypatch.setattr(tiles, "CELLS_PER_STACK", 1)
    monkeypatch.setattr(tiles, "PADDING", 1.001)
    for actual, expected in zip(prior.infer(*infer_args)[:4], baseline):
        assert actual == pytest.approx(expected, rel=1e-10)


def test_oversized_document_is_split_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "CELLS_PER_TILE", 200)
    assert (
        tiles.build_grid(make_df(spark, COUNT_SCHEMA, OVERSIZED_DOC_COUNTS))
        .tiles.agg(F.max(F.size("counts")))
        .first()[0]
        < 250
    )


@pytest.mark.parametrize("count", [8, 32, 128])
def test_shuffle_bytes_per_cell_and_max_group_size_stay_bounded_as_corpus_grows(
    spark, monkeypatch, count
):
    num_topics, cells_per_tile, fan_in = 50, 500, 12
    monkeypatch.setattr(tiles, "CELLS_PER_TILE", cells_per_tile)
    monkeypatch.setattr(passes, "FAN_IN", fan_in)
    # Each document has five terms: one shared by all documents, and four from vocabularies that grow with the corpus.
    term_expr = (
        f"concat(id % 5, '-', pmod(hash(id), 1 + {count} * 20 * (id % 5))) AS term"
    )
    corpus_df = spark.range(count * cells_per_tile).selectExpr(
        "string(id DIV 5) AS document", term_expr, "1L AS n"
    )
    shuffle_stats = []
    original_by_tile = tiles.Grid.by_tile

    def instrumented_by_tile(grid, df):
        df = passes.store(df)
        row_bytes = F.zeroifnull(F.length("members")) + F.zeroifnull(F.length("values"))
        shuffle_stats.append(
            np.array(
                collect_rows(
                    df.groupBy("tile").agg(F.sum(row_bytes), F.count("*")).drop("tile")
                )
            )
        )
        return original_by_tile(grid, df)

    with tiles.build_grid(corpus_df).for_models([num_topics]) as grid:
        state = passes.store(em.init_random_state(grid, seed=1))
        monkeypatch.setattr(tiles.Grid, "by_tile", instrumented_by_tile)
        passes.run_pass(
            grid, state, partial(em.step, em.TrainingPhase(Dirichlet(), 5, 0))
        )
    assert grid.most_tiles == count and len(shuffle_stats) == (
        2 if count <= fan_in else 4
    )
    for group_stats in shuffle_stats:
        # A shuffle moves at most one double per topic for each cell and document, and no group is much larger than a tile.
        assert group_stats[:, 0].sum() < 8 * num_topics * count * cells_per_tile * (
            1 + 1 / 5
        )
        assert (
            group_stats[:, 0].max() < 1.3 * 8 * num_topics * cells_per_tile
            and group_stats[:, 1].max() <= 2 * fan_in + 1
        )


def test_shuffle_files_do_not_accumulate_across_passes(spark, counts, monkeypatch):
    monkeypatch.setattr(tiles, "CELLS_PER_TILE", len(CELLS) // 2)
    monkeypatch.setattr(tiles, "MIN_SPREAD", 2)
    monkeypatch.setattr(passes, "PASSES_PER_STATE", 1)
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_ids():
        return {
            file.name.split("_")[1]
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    with tiles.build_grid(counts).for_models([3]) as grid:
        initial_state = passes.store(em.init_random_state(grid, seed=1))
        existing_ids = get_shuffle_ids()
        snapshots = []
        em.fit(
            grid,
            initial_state,
            em.TrainingPhase(Dirichlet(), 6, 0),
            on_state=lambda _: snapshots.append(get_shuffle_ids() - existing_ids),
        )
    # Each pass runs two shuffles, whose cleanup may still be in progress when on_state is called.
    assert grid.most_tiles > 1 and len(snapshots) > 6 and max(map(len, snapshots)) <= 4


def test_models_with_different_topic_counts_use_separate_groups(counts):
    with tiles.build_grid(counts).for_models([2, 3, 4]) as grid:
        assert grid.tiles.select(F.spark_partition_id()).distinct().count() == 3
        assert collect_rows(
            grid.by_tile(em.init_random_state(grid, seed=1)).count(), "topics"
        ) == [(2,), (3,), (4,)]


def test_lda_stops_early_on_convergence(counts):
    trace = [
        value
        for _, value in collect_rows(
            fit_lda(counts, 3, seed=1).trace(), "iteration", "log_likelihood"
        )
    ]
    assert len(trace) < fitting.LDA_ITERATIONS / 2 and trace == sorted(trace)
    totals = np.array([n for _, n in counts.groupBy("term").sum("n").collect()])
    unigram_baseline = totals @ np.log(totals / totals.sum())
    reference_model = fit_lda(
        counts, 3, seed=1, iterations=2 * fitting.LDA_ITERATIONS, tolerance=0
    )
    assert trace[-1] - unigram_baseline == pytest.approx(
        vectors(reference_model, "trace")[""][-1] - unigram_baseline, rel=0.01
    )


def test_correlated_model_recovers_topic_correlations(spark):
    rng = np.random.default_rng(4)
    weights = np.exp(
        rng.multivariate_normal(
            [0, 0, 0], [[4, 2.5, -2], [2.5, 4, -2], [-2, -2, 4]], size=300
        )
    )
    cells = generate_topic_counts(weights / weights.sum(axis=1, keepdims=True))
    model = fit_correlated_topics(make_df(spark, COUNT_SCHEMA, cells), 3, seed=1)
    themes = match_topics_to_themes(model)
    assert sorted(themes) == list(THEMES)
    covariance_rows = collect_rows(
        model.topic_covariance(), "topic", "other_topic", "covariance"
    )
    covariances = {
        themes[topic - 1] + themes[other_topic - 1]: value
        for topic, other_topic, value in covariance_rows
    }
    assert covariances["ab"] == pytest.approx(covariances["ba"])
    assert covariances["ab"] > 0 > max(covariances["ac"], covariances["bc"])
    assert model.topic_mean().count() == 3


def test_interrupted_fit_resumes_from_last_checkpoint(counts, tmp_path, monkeypatch):
    def fit(**options):
        return collect_rows(
            fit_correlated_topics(
                counts, 3, seed=1, iterations=5, **options
            ).probabilities()
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        interrupt_after_version(patch, 3)
        fit(progress_dir=tmp_path)
    written_versions = interrupt_after_version(monkeypatch, 6)
    assert fit(progress_dir=tmp_path) == fit()
    # The final pass only evaluates the fifth iteration.
    assert written_versions == [4, 5, 6]


def test_checkpoints_are_keyed_by_corpus_and_settings(counts, tmp_path):
    fitting.get_checkpoint_store(tmp_path, counts, "seed 1").write(1, counts)
    assert fitting.get_checkpoint_store(
        tmp_path, counts.repartition(2), "seed 1"
    ).finished()
    assert not fitting.get_checkpoint_store(tmp_path, counts, "seed 2").finished()
    assert not fitting.get_checkpoint_store(
        tmp_path, counts.withColumn("n", F.col("n") + 1), "seed 1"
    ).finished()


def test_invalid_arguments_raise_value_error(counts):
    with pytest.raises(ValueError, match="at least 2 documents, but the corpus has 1"):
        fit_correlated_topics(counts.filter(F.col("document") == "d0"), 3, seed=1)
    with pytest.raises(ValueError, match="at least one topic"):
        fit_lda(counts, 0, seed=1)
    with pytest.raises(ValueError, match="must be positive"):
        fit_lda(counts, 3, seed=1, concentration=0)


def test_empty_corpus_returns_empty_model(counts):
    assert fit_lda(counts.limit(0), 3, seed=1, iterations=2).vectors.isEmpty()


def test_inference_is_exact_for_unsplit_and_split_documents(spark, monkeypatch):
    monkeypatch.setattr(inference, "TERMS_PER_PIECE", 2)
    beta = {
        "a": [0.5, 0.1],
        "b": [0.3, 0.0],
        "c": [0.1, 0.2],
        "d": [0.1, 0.7],
        "never": [0.0, 0.0],
    }
    documents = {"long": {"a": 3, "b": 1, "c": 2, "d": 7}, "short": {"a": 1, "d": 1}}
    cells = [
        (name, term, n)
        for name, term_counts in documents.items()
        for term, n in term_counts.items()
    ]
    ignored_cells = [
        ("short", "never", 5),
        ("short", "unknown", 5),
        ("other", "never", 1),
    ]
    beta_rows = [
        (topic + 1, term, value)
        for term, values in beta.items()
        for topic, value in enumerate(values)
    ]

    expected = []
    for name, term_counts in documents.items():
        gamma, doc_length = np.array([0.5, 0.5]), sum(term_counts.values())
        for _ in range(3):
            gamma = (
                sum(
                    n * gamma * beta[term] / (gamma @ beta[term])
                    for term, n in term_counts.items()
                )
                / doc_length
            )
        expected += [
            (name, topic + 1, float(value), doc_length)
            for topic, value in enumerate(gamma)
        ]
    beta_df = make_df(spark, "topic int, term string, beta double", beta_rows)
    mixtures_df = infer_mixtures(
        make_df(spark, COUNT_SCHEMA, cells + ignored_cells),
        ["document"],
        beta_df,
        iterations=3,
    )
    assert_same_rows(collect_rows(mixtures_df), expected)


@pytest.mark.parametrize(
    "documents, cells_each, expected",
    [
        (100, 5000, 1),
        (200, 5000, 8),
        (1200, 5000, 12),
        (4800, 5000, 12),
        (12_000, 5000, 30),
        (4_000_000, 7, 20),
    ],
)
def test_tile_size_increases_before_tile_count(spark, documents, cells_each, expected):
    doc_sizes_df = spark.range(documents).selectExpr(
        "0L AS corpus", f"{cells_each}L AS own_cells", f"{cells_each}L AS length"
    )
    assert (
        tiles._compute_grid_shapes(doc_sizes_df, tiles.MIN_SPREAD).first().tiles
        == expected
    )


def test_large_state_is_materialised_more_often_with_same_result(counts, monkeypatch):
    monkeypatch.setattr(tiles, "CELLS_PER_TILE", len(CELLS) // 2 + 1)
    monkeypatch.setattr(tiles, "MIN_SPREAD", 2)

    def run_fit():
        states = []
        final_state = em.fit(
            grid,
            em.init_random_state(grid, seed=1),
            em.TrainingPhase(Dirichlet(), 3, 0),
            on_state=states.append,
        )
        return len(states), collect_rows(passes.get_state_totals(final_state))

    with tiles.build_grid(counts).for_models([3]) as grid:
        assert grid.state_values == 3 * (2 * 60 + 120)
        baseline_state_count, expected = run_fit()
        monkeypatch.setattr(passes, "MAX_PENDING_VALUES", 2 * grid.state_values)
        assert (baseline_state_count, *run_fit()) == (1, 2, expected)


def test_small_groups_are_fitted_without_shuffling_state(spark, counts, monkeypatch):
    standalone_model = fit_lda(counts, 3, seed=1)
    book_counts_df = make_df(
        spark,
        f"{COUNT_SCHEMA}, book int",
        [*((*cell, 1) for cell in CELLS), ("lone", "sea", 1, 2)],
    )
    monkeypatch.setattr(
        tiles.Grid, "by_tile", lambda *_: pytest.fail("A state was shuffled.")
    )
    grouped_model = fit_lda_per_group(book_counts_df, "book", max_topics=3, seed=1)
    assert collect_rows(grouped_model.vectors.drop("model_id")) == collect_rows(
        standalone_model.vectors.drop("model_id")
    )
