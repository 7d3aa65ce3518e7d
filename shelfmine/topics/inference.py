"""Infer the topic mixtures of new documents while holding a model's topics fixed."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmine.functions.numeric import collect_ordered_list
from shelfmine.operators.skew import salted_join, with_group_aggregates
from shelfmine.workspace import materialize

TERMS_PER_PIECE = 20_000


def infer_mixtures(
    counts: DataFrame, document: Sequence[str], terms: DataFrame, iterations: int
) -> DataFrame:
    """Infer ``*document, topic, gamma, words`` from ``*document, term, n`` counts and one model's ``terms``.

    Mixtures are initialized uniformly and updated for exactly ``iterations`` EM steps. Terms with no positive
    probability under the model are ignored. The model is joined to the counts, not broadcast. A document with up to
    `TERMS_PER_PIECE` terms runs all its steps in one task; a longer one is split into pieces whose partial results
    are aggregated after every step.
    """
    term_betas = terms.groupBy("term").agg(
        collect_ordered_list("beta", by="topic").alias("beta")
    )
    in_vocab_counts = materialize(
        counts.join(terms.filter(F.col("beta") > 0), "term", "left_semi")
    )
    cells = materialize(salted_join(in_vocab_counts, term_betas, ["term"], document))
    piece_count = F.ceil(F.count("*") / TERMS_PER_PIECE)
    cells_with_totals = with_group_aggregates(
        cells, document, ["term"], words=F.sum("n"), pieces=piece_count
    )
    key = [*document, "words", "pieces"]
    pieces = materialize(
        cells_with_totals.groupBy(
            *key, F.pmod(F.xxhash64("term"), "pieces").alias("piece")
        )
        .agg(
            F.collect_list(F.struct("n", "beta")).alias("cells"),
            F.max(F.size("beta")).alias("topics"),
        )
        .select(
            *key,
            "piece",
            "topics",
            F.col("cells.n").alias("n"),
            F.flatten("cells.beta").alias("beta"),
        )
    ).withColumn("gamma", F.array_repeat(1 / F.col("topics"), F.col("topics")))

    mixtures = _compute_partial_mixtures(
        pieces.filter(F.col("pieces") == 1), key, iterations
    )
    split_documents = pieces.filter(F.col("pieces") > 1)
    if not split_documents.isEmpty():
        mixtures = mixtures.unionByName(
            _infer_split_documents(split_documents, key, iterations)
        )
    return mixtures.select(
        *document, (F.col("topic") + 1).alias("topic"), "gamma", "words"
    )


def _infer_split_documents(
    pieces: DataFrame, key: list[str], iterations: int
) -> DataFrame:
    current_pieces = pieces
    for _ in range(iterations):
        mixtures = materialize(
            _compute_partial_mixtures(current_pieces, key, 1)
            .groupBy(*key, "topic")
            .agg(F.sum("gamma").alias("gamma"))
        )
        gamma_vectors = mixtures.groupBy(*key).agg(
            collect_ordered_list("gamma", by="topic").alias("gamma")
        )
        gamma_per_piece = gamma_vectors.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
        )
        current_pieces = pieces.drop("gamma").join(gamma_per_piece, [*key, "piece"])
    return mixtures


def _compute_partial_mixtures(
    pieces: DataFrame, key: list[str], num_steps: int
) -> DataFrame:
    """Return each piece's contribution to its document's mixture after ``num_steps`` EM steps, one row per 0-based topic."""
    gamma = _em_steps_column(
        num_steps, F.col("n"), F.col("beta"), F.col("gamma"), F.col("words")
    )
    return pieces.select(*key, F.posexplode(gamma).alias("topic", "gamma"))


def _em_steps_column(num_steps: int, *columns: Column) -> Column:
    @F.arrow_udf("array<double>")
    def em_steps(
        n: pa.Array, beta: pa.Array, gamma: pa.Array, words: pa.Array
    ) -> pa.Array:
        piece_sizes = n.value_lengths().to_numpy()
        term_freqs = n.flatten().to_numpy() / np.repeat(words.to_numpy(), piece_sizes)
        cell_beta = beta.flatten().to_numpy().reshape(len(term_freqs), -1).T.copy()
        mixtures = gamma.flatten().to_numpy().reshape(len(piece_sizes), -1).T
        for _ in range(num_steps):
            joint = np.repeat(mixtures, piece_sizes, axis=1) * cell_beta
            mixtures = np.add.reduceat(
                joint / joint.sum(axis=0) * term_freqs,
                np.cumsum(piece_sizes) - piece_sizes,
                axis=1,
            )
        return pa.ListArray.from_arrays(
            np.arange(len(piece_sizes) + 1) * len(mixtures), mixtures.T.ravel()
        )

    return em_steps(*columns)
