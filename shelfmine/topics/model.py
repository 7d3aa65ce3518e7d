"""DataFrame representation of fitted topic models."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmine.topics import em
from shelfmine.topics.passes import TileSums, as_lists, map_tiles, get_state_totals
from shelfmine.topics.priors import (
    EMPTY_MOMENTS,
    Dirichlet,
    LogisticNormal,
    Prior,
    VariationalDirichlet,
)
from shelfmine.topics.tiles import Grid, Tile

VECTOR_SCHEMA = "matrix string, item string, doc_length long, vector array<double>"


@dataclass(frozen=True)
class TopicModel:
    """One or more fitted models, keyed by ``model_id``. Topics are numbered from 1.

    ``vectors`` has columns ``model_id, matrix, item, doc_length, vector``, with one vector element per topic. The
    tables from `terms` and `documents` share their schemas with imported models, so the same diagnostics apply.
    """

    vectors: DataFrame
    prior: Prior = Dirichlet()
    tolerance: float = 0.0

    def matrix(self, name: str) -> DataFrame:
        """Return the vectors of ``beta`` (per term), ``gamma`` or ``posterior`` (per document), ``mean`` or ``covariance``."""
        return self.vectors.filter(F.col("matrix") == name)

    def terms(self) -> DataFrame:
        """Return ``model_id, topic, term, beta``: the probability of each term given each topic."""
        return _explode_by_topic(self.matrix("beta"), "beta").select(
            "model_id", "topic", F.col("item").alias("term"), "beta"
        )

    def documents(self) -> DataFrame:
        """Return ``model_id, document, topic, gamma, doc_length``: the topic mixture of each document."""
        rows = _explode_by_topic(self.matrix("gamma"), "gamma")
        return rows.select(
            "model_id", F.col("item").alias("document"), "topic", "gamma", "doc_length"
        )

    def topic_mean(self) -> DataFrame:
        """Return ``model_id, topic, mean``: the mean of a correlated model's log topic weights, centred to sum to 0."""
        return _explode_by_topic(self.matrix("mean"), "mean").select(
            "model_id", "topic", "mean"
        )

    def topic_covariance(self) -> DataFrame:
        """Return ``model_id, topic, other_topic, covariance`` for a correlated model's centred log topic weights."""
        rows = _explode_by_topic(self.matrix("covariance"), "covariance")
        return rows.select(
            "model_id",
            "topic",
            F.col("item").cast("int").alias("other_topic"),
            "covariance",
        )

    def posteriors(self) -> DataFrame:
        """Return ``model_id, document, topic, posterior``: a variational model's per-document Dirichlet parameters."""
        rows = _explode_by_topic(self.matrix("posterior"), "posterior")
        return rows.select(
            "model_id", F.col("item").alias("document"), "topic", "posterior"
        )

    def topic_prior(self) -> DataFrame:
        """Return ``model_id, topic, alpha``: the Dirichlet prior estimated by a variational model."""
        return _explode_by_topic(self.matrix("prior"), "alpha").select(
            "model_id", "topic", "alpha"
        )

    def trace(self) -> DataFrame:
        """Return the convergence history as ``model_id, iteration, assigned, log_likelihood, change, converged``.

        The last iteration corresponds to the fitted model. ``assigned`` is the sum of the iteration's topic counts, and
        ``change`` is the relative change in log-likelihood. A variational model reports ``bound`` instead of the
        log-likelihood, along with each iteration's ``alpha``.
        """
        series = self.vectors.filter(F.col("matrix").isin(*em.SERIES)).groupBy(
            "model_id"
        )
        pivoted = series.pivot("matrix", list(em.SERIES)).agg(F.max("vector"))
        rows = pivoted.select(
            "model_id",
            "trace",
            "alpha",
            F.posexplode("assigned").alias("iteration", "assigned"),
        )
        current = F.get("trace", "iteration")
        previous = F.get("trace", F.col("iteration") - 1)
        change = F.when(
            F.col("iteration") > 1, F.abs(F.try_divide(current, previous) - 1)
        )
        metric_cols = [current.alias("log_likelihood")]
        if isinstance(self.prior, VariationalDirichlet):
            metric_cols = [
                F.get("alpha", "iteration").alias("alpha"),
                current.alias("bound"),
            ]
        convergence_cols = change.alias("change"), F.coalesce(
            change < self.tolerance, F.lit(False)
        ).alias("converged")
        return rows.filter(F.col("iteration") > 0).select(
            "model_id", "iteration", "assigned", *metric_cols, *convergence_cols
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the model's output tables, keyed by the names that the topic reports use to read them."""
        tables = {
            "beta": self.terms(),
            "gamma": self.documents(),
            "trace": self.trace(),
        }
        if isinstance(self.prior, LogisticNormal):
            tables |= {
                "topic_mean": self.topic_mean(),
                "topic_covariance": self.topic_covariance(),
            }
        if isinstance(self.prior, VariationalDirichlet):
            tables |= {
                "topic_prior": self.topic_prior(),
                "posteriors": self.posteriors(),
            }
        return tables

    def probabilities(self) -> DataFrame:
        """Return ``matrix, topic, item, probability``: beta and gamma of a single model in one table."""
        beta_and_gamma = self.vectors.filter(F.col("matrix").isin("beta", "gamma"))
        return _explode_by_topic(beta_and_gamma, "probability").select(
            "matrix", "topic", "item", "probability"
        )


def extract_model_vectors(
    grid: Grid, state: DataFrame, prior: Prior, top_terms: int | None = None
) -> DataFrame:
    """Convert the final ``state`` of a fit to rows of ``corpus, topics`` plus the `VECTOR_SCHEMA` columns.

    With ``top_terms``, each tile emits only that many top terms per topic, including ties.
    """
    extract_vectors = partial(_extract_tile_vectors, prior, top_terms)
    return map_tiles(grid, state, extract_vectors, VECTOR_SCHEMA, **_names()).union(
        extract_trace_vectors(state)
    )


def fit_single_tile_vectors(
    grid: Grid,
    seed: int,
    phases: Sequence[em.TrainingPhase],
    top_terms: int | None = None,
) -> DataFrame:
    """Fit single-tile corpora and return their vectors in the format of `extract_model_vectors`.

    Each corpus is fitted locally within its task, so no state is shuffled.
    """
    extract_vectors = partial(_extract_tile_vectors, phases[-1].prior, top_terms)

    def fit_and_extract(tile: Tile, _: None) -> pa.Table:
        sums = em.fit_single_tile(tile, *phases)
        series = [_rows(name, [""], sums.totals[name][None]) for name in em.SERIES]
        return pa.concat_tables([extract_vectors(tile, sums), *series])

    return map_tiles(
        grid,
        None,
        fit_and_extract,
        VECTOR_SCHEMA,
        hashes=em.term_hashes(seed),
        **_names()
    )


def extract_trace_vectors(state: DataFrame) -> DataFrame:
    """Return the rows of `extract_model_vectors` that `TopicModel.trace` needs, from an intermediate or final state."""
    series = get_state_totals(state).filter(F.col("name").isin(*em.SERIES))
    return series.selectExpr(
        "corpus",
        "topics",
        "name matrix",
        "'' item",
        "bigint(NULL) doc_length",
        "total vector",
    )


def with_model_id(vectors: DataFrame, id_col: str) -> DataFrame:
    """Convert `extract_model_vectors` output to the `TopicModel` schema, keyed by ``id_col`` (``corpus`` or ``topics``)."""
    return vectors.select(
        F.col(id_col).cast("long").alias("model_id"),
        "matrix",
        "item",
        "doc_length",
        "vector",
    )


def _names() -> dict[str, Column]:
    return {name: F.col(name) for name in ("document_names", "term_names")}


def _extract_tile_vectors(
    prior: Prior, top_terms: int | None, tile: Tile, sums: TileSums
) -> pa.Table:
    beta, inference = em.infer(prior, tile, sums)
    terms = tile.extras["term_names"].filter(tile.owned_terms)
    beta = beta[tile.owned_terms]
    if top_terms and top_terms < len(terms):
        is_top_term = (beta >= np.partition(beta, -top_terms, axis=0)[-top_terms]).any(
            axis=1
        )
        terms = terms.filter(is_top_term)
        beta = beta[is_top_term]
    is_owned = tile.owned_documents
    documents = tile.extras["document_names"].filter(is_owned)
    tables = [
        _rows("beta", terms, beta),
        _rows("gamma", documents, inference.mixtures[is_owned], tile.lengths[is_owned]),
    ]
    if isinstance(prior, VariationalDirichlet):
        tables.append(_rows("posterior", documents, inference.posteriors[is_owned]))
        tables += [_rows("prior", [""], np.full((1, tile.topics), inference.alpha))] * (
            tile.number == 0
        )
    if isinstance(prior, LogisticNormal) and tile.number == 0:
        mean, covariance = prior.normal(
            sums.totals.get(em.MOMENTS, EMPTY_MOMENTS), tile.topics
        ).log_weights()
        topic_labels = [str(topic + 1) for topic in range(tile.topics)]
        tables += [
            _rows("mean", [""], mean[None]),
            _rows("covariance", topic_labels, covariance),
        ]
    return pa.concat_tables(tables)


def _rows(
    matrix: str,
    items: pa.Array | list[str],
    vectors: np.ndarray,
    doc_lengths: np.ndarray | None = None,
) -> pa.Table:
    doc_lengths = (
        pa.nulls(len(items), pa.int64()) if doc_lengths is None else doc_lengths
    )
    metadata_cols = {
        "matrix": pa.repeat(matrix, len(items)),
        "item": items,
        "doc_length": doc_lengths,
    }
    return pa.table(metadata_cols | {"vector": as_lists(vectors)})


def _explode_by_topic(vectors: DataFrame, value_col: str) -> DataFrame:
    rows = vectors.select("*", F.posexplode("vector").alias("topic", value_col))
    return rows.withColumn("topic", F.col("topic") + 1)
