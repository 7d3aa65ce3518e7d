"""Topic quality metrics: NPMI coherence (Bouma 2009) and exclusivity of each topic's top terms."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmine.operators.ranking import limit_per_group
from shelfmine.operators.skew import join_word_list
from shelfmine.topics.diagnostics import TOPIC_KEY
from shelfmine.workspace import materialize, stage

COHERENCE_TERMS = 10
# Documents are hash-partitioned into blocks, with these approximate limits on documents and occurrences per block.
DOCUMENTS_PER_BLOCK = 16_384
CELLS_PER_BLOCK = 2_000_000
PAIRS_PER_BATCH = 1024

_TERM_PAIR_KEY = ["term", "other"]


def score_topic_quality(
    terms: DataFrame, occurrences: DataFrame, document_key: Sequence[str]
) -> DataFrame:
    """Return ``model_id, topic, coherence, exclusivity, seen``, computed from the top terms of each topic in ``terms``.

    ``occurrences`` has one row per ``document_key`` and ``term``, and should be materialized. ``coherence`` is the mean
    normalised pointwise mutual information (NPMI) of the top term pairs, from -1 to 1. ``seen`` counts the top terms
    that occur. ``exclusivity`` is the topic's mean share of each top term's probability summed across topics.

    Pairs are never generated per document, and documents are not replicated per topic. Within a block, each term has a
    bitmap of the documents containing it. A pair is counted by intersecting two bitmaps, once for all its topics.
    """
    exclusivity = F.col("beta") / F.sum("beta").over(
        Window.partitionBy("model_id", "term")
    )
    nonzero_terms = terms.filter(F.col("beta") > 0).withColumn("own_share", exclusivity)
    top_terms = materialize(
        limit_per_group(
            nonzero_terms, [F.desc("beta"), "term"], COHERENCE_TERMS, by=TOPIC_KEY
        )
    )
    num_cells, num_docs = occurrences.agg(
        F.count("*"), F.count_distinct(F.struct(*document_key))
    ).first()
    num_blocks = max(
        math.ceil(num_cells / CELLS_PER_BLOCK),
        math.ceil(num_docs / DOCUMENTS_PER_BLOCK),
        1,
    )

    # Pairing a term with itself gives its document frequency.
    distinct_pairs = (
        _build_term_pairs(top_terms, term="other")
        .filter("place <= later")
        .select(_TERM_PAIR_KEY)
        .distinct()
    )
    cooccurrences = materialize(
        _count_cooccurrences(
            occurrences, document_key, materialize(distinct_pairs), num_blocks
        )
    )
    doc_freqs = cooccurrences.filter("term = other").select(
        "term", F.col("both").alias("with_a")
    )
    term_stats = top_terms.join(doc_freqs, "term", "left")
    pairs = (
        _build_term_pairs(term_stats, term="other", with_a="with_b")
        .filter("place < later")
        .join(cooccurrences, _TERM_PAIR_KEY, "left")
    )

    pair_count = F.col("both")
    raw_npmi = F.ln(pair_count / F.col("with_a") * num_docs / F.col("with_b")) / F.ln(
        num_docs / pair_count
    )
    npmi = (
        F.when(pair_count.isNull(), -1.0)
        .when(pair_count == num_docs, 1.0)
        .otherwise(raw_npmi)
    )
    coherence_df = pairs.groupBy(*TOPIC_KEY).agg(F.avg(npmi).alias("coherence"))
    seen_count = F.count("with_a").cast("int").alias("seen")
    exclusivity_df = term_stats.groupBy(*TOPIC_KEY).agg(
        F.avg("own_share").alias("exclusivity"), seen_count
    )
    all_topics = terms.select(*TOPIC_KEY).distinct()
    return (
        all_topics.join(coherence_df, TOPIC_KEY, "left")
        .join(exclusivity_df, TOPIC_KEY, "left")
        .fillna(0, ["seen"])
    )


def _build_term_pairs(top_terms: DataFrame, **names: str) -> DataFrame:
    """Self-join each topic's top terms, renaming the right side's ``place`` to ``later`` and others per ``names``."""
    return top_terms.join(
        top_terms.select(*TOPIC_KEY, "place", *names).toDF(
            *TOPIC_KEY, "later", *names.values()
        ),
        TOPIC_KEY,
    )


def _count_cooccurrences(
    occurrences: DataFrame,
    document_key: Sequence[str],
    pairs: DataFrame,
    num_blocks: int,
) -> DataFrame:
    """Return ``term, other, both``: the number of documents containing each of the ``pairs``, omitting zero counts."""
    word_list = stage(pairs.select(F.col("term").alias("word")).distinct())
    block = (
        F.pmod(F.xxhash64(*document_key), F.lit(num_blocks)).cast("int").alias("block")
    )
    cells_by_block = join_word_list(occurrences, word_list, column="term").select(
        block, *document_key, "term"
    )
    pairs_by_block = pairs.select(
        F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("block"),
        *_TERM_PAIR_KEY,
    )
    cells_by_block, pairs_by_block = (
        df.repartitionById(num_blocks, "block").groupBy("block")
        for df in (cells_by_block, pairs_by_block)
    )

    def count_block_pairs(cells: pa.Table, block_pairs: pa.Table) -> pa.Table:
        vocabulary = block_pairs["term"].unique()
        encoded = cells.select(list(document_key)).append_column(
            "term", pc.index_in(cells["term"], value_set=vocabulary)
        )
        doc_terms = encoded.group_by(list(document_key), use_threads=False).aggregate(
            [("term", "list")]
        )["term_list"]
        doc_indices = pc.list_parent_indices(doc_terms).to_numpy().astype(np.uint64)
        bitmaps = np.zeros((len(vocabulary), len(doc_terms) // 64 + 1), np.uint64)
        np.bitwise_or.at(
            bitmaps,
            (pc.list_flatten(doc_terms).to_numpy(), doc_indices // 64),
            1 << doc_indices % 64,
        )
        pair_indices = np.stack(
            [
                pc.index_in(block_pairs[name], value_set=vocabulary).to_numpy()
                for name in _TERM_PAIR_KEY
            ]
        )
        batches = np.array_split(
            pair_indices, len(block_pairs) // PAIRS_PER_BATCH + 1, axis=1
        )
        pair_counts = np.concatenate(
            [
                np.bitwise_count(bitmaps[a] & bitmaps[b]).sum(axis=1, dtype=np.int64)
                for a, b in batches
            ]
        )
        return (
            block_pairs.select(_TERM_PAIR_KEY)
            .append_column("both", pa.array(pair_counts))
            .filter(pair_counts > 0)
        )

    counts = cells_by_block.cogroup(pairs_by_block).applyInArrow(
        count_block_pairs, "term string, other string, both long"
    )
    return counts.groupBy(_TERM_PAIR_KEY).agg(F.sum("both").alias("both"))
