"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Fingerprints are deduplicated, `pivots` finds edges between similar ones, and the edges are grouped into connected
components.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfmine.llm.arrays import (
    Words,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    iter_text_blocks,
)
from shelfmine.llm.components import connected_components
from shelfmine.llm.pivots import find_near_duplicate_edges
from shelfmine.llm.rows import wrap_input_row, document_key, unwrap_input_row
from shelfmine.operators.skew import (
    broadcast_if_small,
    salted_join,
    with_group_aggregates,
)
from shelfmine.workspace import materialize, stage

SHINGLE_SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row. The fingerprint is a signed 64-bit integer.

    Documents are connected if the Hamming distance between their `fingerprint` values is at most ``max_distance``.
    ``component_id`` is the minimum ID in the connected component, including the document's own. No edges are missed.

    Null and empty texts have fingerprint zero and are matched like any other; long texts are not truncated. Duplicate
    rows are preserved. Rows with a null ID still connect other rows, and ``component_id`` is null only if every ID in
    the component is null. Empty input gives empty output. Other columns are ignored.
    """
    with_leaders = _add_component_leaders(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    return with_leaders.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, unchanged: the row with the minimum ID.

    Ties are broken by a hash of the text, then by the remaining columns. Retained texts are shuffled only if the set
    of duplicate keys is too large to broadcast.
    """
    with_leaders = _add_component_leaders(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    key_counts = with_leaders.groupBy(
        "key", (F.col("key") == F.col("leader")).alias("leads")
    ).agg(F.count("*").alias("n_rows"))
    duplicate_keys = stage(
        key_counts.filter("n_rows > 1 OR NOT leads")
        .select("key", "leads")
        .hint("rebalance")
    )
    keyed_docs = wrap_input_row(docs, key=document_key())
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys), "key", "left_anti"
    ).select("row")
    if not (duplicate_leader_keys := duplicate_keys.filter("leads")).isEmpty():
        tie_break_window = Window.partitionBy("key").orderBy(
            F.to_json(F.col("row").withField("text", F.lit("")))
        )
        tied_rows = keyed_docs.join(
            broadcast_if_small(stage(duplicate_leader_keys.hint("rebalance"))),
            "key",
            "left_semi",
        )
        deduplicated = deduplicated.union(
            tied_rows.withColumn("copy", F.row_number().over(tie_break_window))
            .filter("copy = 1")
            .select("row")
        )
    return unwrap_input_row(deduplicated)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text. A bit is set if it is set in the XXH64 of more than half of the shingles.

    Shingles are all windows of ``shingle_words`` consecutive words, ASCII-lowercased and joined by single spaces.
    A text with fewer words forms a single shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_simhashes(texts[block], shingle_words)
                    for block in iter_text_blocks(texts)
                ]
            )
        )

    return simhash(text.cast("string"))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    simhash = fingerprint(F.col("text"), shingle_words)
    return materialize(
        docs.select(document_key().alias("key"), simhash.alias("fingerprint"))
    )


def _add_component_leaders(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``leader``, the minimum key in the connected component, to each ``key, fingerprint`` row."""
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must lie between 0 and 8 bits.")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.count("*").alias("copies"), F.min("key").alias("first")
        )
    )
    edges = find_near_duplicate_edges(distinct, max_distance)
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    leaders = materialize(
        with_group_aggregates(
            materialize(with_roots), ["root"], ["fingerprint"], leader=F.min("first")
        )
    )
    return salted_join(fingerprints, leaders, ["fingerprint"], ["key"], size="copies")


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(pc.ascii_lower(texts).cast(pa.string()))
    word_strings = words.vocabulary.take(words.codes)
    text_bytes = (
        pc.binary_join(
            to_list_array(np.array([0, len(word_strings)]), word_strings), " "
        )[0]
        .as_buffer()
        .to_pybytes()
    )
    word_starts = lengths_to_offsets(pc.binary_length(word_strings).to_numpy() + 1)

    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    doc_indices = offsets_to_row_indices(lengths_to_offsets(n_shingles))
    shingle_starts = concat_ranges(words.bounds[:-1], n_shingles)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, words.bounds[doc_indices + 1]
    )
    spans = zip(
        word_starts[shingle_starts].tolist(), (word_starts[shingle_ends] - 1).tolist()
    )
    hashes = np.array(
        [xxh64_intdigest(text_bytes[start:end], SHINGLE_SEED) for start, end in spans],
        "<u8",
    )

    # Building a histogram for each of the eight bytes is much cheaper than counting 64 bits individually.
    histograms = (
        np.bincount(doc_indices * 256 + byte, minlength=256 * len(texts))
        for byte in hashes.view("u1").reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
