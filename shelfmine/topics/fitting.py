"""Fit topic models to ``document, term, n`` counts with one row per document and term.

After initialization, a fit runs on the full, unweighted counts until the relative change in its objective falls below
``tolerance``, for at most ``iterations`` passes. `TopicModel.trace` reports the convergence history. Results are
deterministic for the same counts and seed, regardless of row order or partitioning. Counts are read more than once, so
pass a stored or materialized table.

With ``progress_dir``, an interrupted fit resumes from its last iteration. ``on_trace`` is called with the current trace
whenever the fit state is checkpointed, which in that case happens after every iteration.
"""

import hashlib
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmine.sources.versions import VersionStore
from shelfmine.topics import bands, em, passes, tiles
from shelfmine.topics.em import TrainingPhase
from shelfmine.topics.model import (
    TopicModel,
    fit_single_tile_vectors,
    extract_model_vectors,
    with_model_id,
    extract_trace_vectors,
)
from shelfmine.topics.priors import Dirichlet, LogisticNormal, VariationalDirichlet
from shelfmine.topics.spectral import find_anchor_topics
from shelfmine.workspace import materialize

TOLERANCE = 5e-5
BOUND_TOLERANCE = 1e-5
# Safety limit only. Fits usually converge after 20 to 60 passes.
LDA_ITERATIONS = 500
CORRELATED_ITERATIONS = 25

START = TrainingPhase(
    Dirichlet(concentration=2.0),
    LDA_ITERATIONS,
    tolerance=2e-3,
    min_iterations=12,
    levelled=True,
)
# Anchor candidates per topic for spectral initialization, taken from the terms with the highest document frequency.
CANDIDATES_PER_TOPIC = 12

TraceCallback = Callable[[DataFrame], object] | None


def fit_lda(
    counts: DataFrame,
    topics: int | Sequence[int],
    seed: int,
    iterations: int = LDA_ITERATIONS,
    concentration: float | None = None,
    tolerance: float = TOLERANCE,
    progress_dir: str | None = None,
    on_trace: TraceCallback = None,
) -> TopicModel:
    """Fit latent Dirichlet allocation (LDA) with smoothed topics.

    Multiple topic counts are fitted in parallel, with the topic count as ``model_id``. The ``concentration`` of the
    document-topic prior is estimated from the counts unless it is given.
    """
    return _fit(
        counts,
        topics,
        seed,
        TrainingPhase(Dirichlet(concentration), iterations, tolerance),
        progress_dir,
        on_trace,
    )


def fit_variational_lda(
    counts: DataFrame,
    topics: int | Sequence[int],
    seed: int,
    iterations: int = LDA_ITERATIONS,
    tolerance: float = BOUND_TOLERANCE,
    progress_dir: str | None = None,
    on_trace: TraceCallback = None,
) -> TopicModel:
    """Fit LDA by variational EM, which also estimates the prior and each document's posterior."""
    return _fit(
        counts,
        topics,
        seed,
        TrainingPhase(VariationalDirichlet(), iterations, tolerance),
        progress_dir,
        on_trace,
    )


def fit_correlated_topics(
    counts: DataFrame,
    topics: int,
    seed: int,
    iterations: int = CORRELATED_ITERATIONS,
    tolerance: float = TOLERANCE,
    progress_dir: str | None = None,
    on_trace: TraceCallback = None,
) -> TopicModel:
    """Fit a correlated topic model, initialized from the corpus's anchor-word topics."""
    return _fit(
        counts,
        topics,
        seed,
        TrainingPhase(LogisticNormal(), iterations, tolerance),
        progress_dir,
        on_trace,
    )


FITTERS = {
    "lda": fit_lda,
    "variational": fit_variational_lda,
    "correlated": fit_correlated_topics,
}


def fit_lda_per_group(
    counts: DataFrame,
    group_col: str,
    max_topics: int,
    seed: int,
    iterations: int = LDA_ITERATIONS,
    top_terms: int | None = None,
    tolerance: float = TOLERANCE,
) -> TopicModel:
    """Fit a separate LDA model for each value of ``group_col`` (an integer column) that has at least two documents.

    Each model has as many topics as documents, capped at ``max_topics``, and uses the group value as its ``model_id``.
    It matches the result of `fit_lda` on that group alone. With ``top_terms``, the output only includes terms that
    could rank among the top ``top_terms`` of some topic.
    """
    num_topics = F.least("corpus_documents", F.lit(max_topics)).cast("int")
    phase = TrainingPhase(Dirichlet(), iterations, tolerance)

    def fit_vectors(corpora: tiles.Grid) -> DataFrame:
        with corpora.for_models([num_topics]) as grid:
            if grid.most_tiles == 1:
                return materialize(
                    with_model_id(
                        fit_single_tile_vectors(grid, seed, [START, phase], top_terms),
                        "corpus",
                    )
                )
            state = em.fit_phases(grid, seed, START, phase)
            return materialize(
                with_model_id(
                    extract_model_vectors(grid, state, phase.prior, top_terms), "corpus"
                )
            )

    grids = tiles.build_grid(
        counts, group_col, min_documents=2, banded_for=max_topics
    ).small_and_large()
    return TopicModel(
        reduce(DataFrame.union, map(fit_vectors, grids)), phase.prior, tolerance
    )


def anchor_topics(counts: DataFrame, topics: int, seed: int = 0) -> DataFrame:
    """Return materialized ``topic, term, anchor, beta`` for up to ``topics`` topics, found by `spectral` without EM."""
    with tiles.build_grid(counts).for_models(validate_topic_counts(topics)) as grid:
        return materialize(find_anchor_topics(grid, topics, seed).terms())


def init_lda_state(
    grid: tiles.Grid, seed: int, checkpoint_store: VersionStore | None = None
) -> DataFrame:
    """Return the initial LDA state, computed by a coarse warm-up fit on length-normalized counts.

    With random initialization alone, a book containing most of the words would dominate most of the topics. Warm-up
    passes do not count as iterations of the fit, so they are only saved to ``checkpoint_store`` every few passes.
    """
    random_state = em.init_random_state(grid, seed)
    return em.reset_for_next_phase(
        em.fit(
            grid,
            random_state,
            START,
            checkpoint_store,
            passes_per_state=passes.PASSES_PER_STATE,
        )
    )


def get_checkpoint_store(
    base_dir: str, counts: DataFrame, *settings: object
) -> VersionStore:
    """Return a checkpoint store keyed by a fingerprint of the counts and settings, so only a matching run is resumed."""
    checksum = counts.agg(
        F.count("*"), F.bit_xor(F.xxhash64("document", "term", "n"))
    ).first()
    size_config = (
        tiles.CELLS_PER_TILE,
        tiles.CELLS_PER_SMALL_TILE,
        tiles.MAX_SMALL_TILES,
        tiles.DOCUMENTS_PER_TILE,
    )
    spread_config = tiles.MIN_SPREAD, tiles.MAX_UNSPREAD_TILES
    group_config = (
        tiles.TEAMS,
        tiles.MAX_TILES_PER_GROUP,
        tiles.MAX_TILE_TOPICS_PER_GROUP,
    )
    band_config = bands.BINS_PER_DOUBLING, bands.MAX_IMBALANCE, bands.MAX_TEAM_VALUES
    layout = (
        *size_config,
        *spread_config,
        *group_config,
        *band_config,
        tiles.TILE_ARRAY_COLUMNS,
        passes.FAN_IN,
        passes.STATE_SCHEMA.names,
    )
    fingerprint = hashlib.sha256(
        repr((*checksum, *layout, *settings)).encode()
    ).hexdigest()[:16]
    return VersionStore(counts.sparkSession, f"{base_dir}/{fingerprint}")


def validate_topic_counts(topics: int | Sequence[int]) -> list[int]:
    """Validate one or more topic counts and return them as a sorted, deduplicated list."""
    topic_counts = sorted({topics} if isinstance(topics, int) else set(topics))
    if not topic_counts or topic_counts[0] < 1:
        raise ValueError(
            f"A model needs at least one topic, but {topics} was asked for."
        )
    return topic_counts


def _fit(
    counts: DataFrame,
    topics: int | Sequence[int],
    seed: int,
    phase: TrainingPhase,
    progress_dir: str | None,
    on_trace: TraceCallback,
) -> TopicModel:
    topic_counts = validate_topic_counts(topics)
    is_correlated = isinstance(phase.prior, LogisticNormal)

    def get_store(*phases: TrainingPhase) -> VersionStore | None:
        return (
            get_checkpoint_store(progress_dir, counts, topic_counts, seed, *phases)
            if progress_dir
            else None
        )

    def report_trace(state: DataFrame) -> None:
        on_trace(
            TopicModel(
                with_model_id(extract_trace_vectors(state), "topics"),
                phase.prior,
                phase.tolerance,
            ).trace()
        )

    def init_state() -> DataFrame:
        if is_correlated:
            return find_anchor_topics(
                grid, topics, seed, CANDIDATES_PER_TOPIC * topics
            ).start(seed)
        return init_lda_state(
            grid, seed, get_store(START) if grid.most_tiles > 1 else None
        )

    # The other priors iterate within each document, so their documents cannot be split across tiles.
    banded_for = topic_counts[-1] if isinstance(phase.prior, Dirichlet) else None
    with tiles.build_grid(counts, banded_for=banded_for).for_models(
        topic_counts
    ) as grid:
        if is_correlated and grid.documents < 2:
            raise ValueError(
                f"This model needs at least 2 documents, but the corpus has {grid.documents}."
            )
        if is_correlated or progress_dir or on_trace:
            store = get_store(START, phase)
            state = em.fit(
                grid,
                None if store and store.finished() else init_state(),
                phase,
                store,
                on_trace and report_trace,
            )
        else:
            state = em.fit_phases(grid, seed, START, phase)
        vectors = with_model_id(
            extract_model_vectors(grid, state, phase.prior), "topics"
        )
        return TopicModel(materialize(vectors), phase.prior, phase.tolerance)
