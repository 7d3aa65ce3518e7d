"""Correlated topic model inference on new documents with fixed topics: MAP topic mixtures and their standard errors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmine.functions.numeric import collect_ordered_list
from shelfmine.operators.skew import join_word_list
from shelfmine.topics.laplace import Normal, find_posteriors, softmax
from shelfmine.topics.passes import as_lists
from shelfmine.topics.tiles import iter_padded_batches
from shelfmine.workspace import stage

# Added to the covariance diagonal in `estimate_empirical_prior`, so that it is invertible even with few documents.
RIDGE = 0.01
TOLERANCE = 1e-5


def estimate_empirical_prior(documents: DataFrame) -> Normal:
    """Estimate the mean and population covariance of the log weights in one model's ``document, topic, gamma`` rows."""

    def compute_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_gamma = np.log(batch["gamma"].flatten().to_numpy()).reshape(
                len(batch), -1
            )
            design = np.column_stack(
                [np.ones(len(batch)), log_gamma[:, :-1] - log_gamma[:, -1:]]
            )
            yield pa.record_batch(
                {
                    "place": np.arange(design.shape[1] ** 2),
                    "total": (design.T @ design).ravel(),
                }
            )

    mixtures = (
        documents.groupBy("document")
        .agg(collect_ordered_list("gamma", by="topic").alias("gamma"))
        .select("gamma")
    )
    sums = (
        mixtures.mapInArrow(compute_cross_products, "place long, total double")
        .groupBy("place")
        .sum("total")
        .collect()
    )
    products = np.array([total for _, total in sorted(sums)] or [1.0])
    moments = products.reshape(round(len(products) ** 0.5), -1) / products[0]
    mean = moments[0, 1:]
    return Normal(
        mean, moments[1:, 1:] - np.outer(mean, mean) + RIDGE * np.eye(len(mean))
    )


def load_fitted_prior(topic_mean: DataFrame, topic_covariance: DataFrame) -> Normal:
    """Load the prior of one correlated model from the tables of the same names in `TopicModel.tables`."""
    mean = np.array([row["mean"] for row in topic_mean.orderBy("topic").collect()])
    covariance = np.array(
        [
            row.covariance
            for row in topic_covariance.orderBy("topic", "other_topic").collect()
        ]
    )
    return Normal.of_log_weights(mean, covariance.reshape(len(mean), len(mean)))


def infer_with_errors(
    counts: DataFrame, document_cols: Sequence[str], terms: DataFrame, prior: Normal
) -> DataFrame:
    """Infer topic mixtures and standard errors from ``*document_cols, term, n`` counts and one model's ``terms``.

    Returns ``*document_cols, topic, words, gamma, std_error``. Terms that the model cannot generate are ignored, and
    documents with no other terms are dropped. Each document is solved as a unit, so the topic vectors of its distinct
    terms must fit in a single row. Their number is bounded by the model's vocabulary size.
    """

    @F.arrow_udf("gamma array<double>, std_error array<double>")
    def approximate_posterior(n: pa.Array, beta: pa.Array) -> pa.Array:
        num_topics = len(prior.mean) + 1
        sizes = n.value_lengths().to_numpy()
        cell_betas = beta.flatten().to_numpy().reshape(-1, num_topics)
        results = np.empty((2, len(n), num_topics))
        for documents, cells, padded_counts in iter_padded_batches(
            sizes, n.flatten().to_numpy()
        ):
            posteriors = find_posteriors(
                padded_counts, cell_betas[cells], prior, None, TOLERANCE
            )
            results[:, documents] = (
                softmax(posteriors.modes),
                posteriors.standard_errors(),
            )
        return pa.StructArray.from_arrays(
            list(map(as_lists, results)), ["gamma", "std_error"]
        )

    betas = terms.groupBy(F.col("term").alias("word")).agg(
        collect_ordered_list("beta", by="topic").alias("beta")
    )
    cells = join_word_list(
        counts, stage(betas.filter(F.array_max("beta") > 0)), column="term"
    )
    by_document = cells.groupBy(*document_cols).agg(
        F.sum("n").alias("words"),
        collect_ordered_list(F.struct("n", "beta"), by="term").alias("cells"),
    )
    inferred = by_document.withColumn(
        "solved", approximate_posterior("cells.n", F.flatten("cells.beta"))
    ).select("*", "solved.*")
    exploded = inferred.select(
        *document_cols, "words", F.posexplode_outer(F.arrays_zip("gamma", "std_error"))
    )
    return exploded.select(
        *document_cols, (F.col("pos") + 1).alias("topic"), "words", "col.*"
    )
