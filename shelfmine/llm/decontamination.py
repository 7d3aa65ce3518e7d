"""Detect benchmark items in training documents with greedy string tiling, even if their parts were reordered.

Documents and items are joined on seeds, which are hashes of word n-grams. Every tile consists of shared seeds, so they
give an upper bound on a document's coverage of an item. Only pairs whose bound meets the threshold are tiled.

Text is tokenized on whitespace, lowercased and stripped of everything except letters, marks and digits. In scripts that
are written without spaces, each letter counts as a word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmine.functions.numeric import collect_ordered_list
from shelfmine.llm.arrays import (
    HASH_BASE,
    Words,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_text_blocks,
)
from shelfmine.llm.rows import wrap_input_row, document_key, unwrap_input_row
from shelfmine.llm.tiling import Tile, greedy_string_tiling
from shelfmine.operators.skew import (
    broadcast_if_small,
    salted_join,
    with_group_aggregates,
)
from shelfmine.workspace import stage

# Benchmarks up to this size are broadcast to avoid shuffling the corpus. Larger ones use a shuffle join.
MAX_BROADCAST_BYTES = 16 << 20
PREFILTER_BITS = 24
UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")

_UNSPACED_LETTER = (
    "[" + "".join(rf"\p{{{script}}}" for script in UNSPACED_SCRIPTS) + r"]\pM*"
)
_KEY_TYPE = pa.struct(
    {"anonymous": pa.bool_(), "doc_id": pa.int64(), "digest": pa.int64()}
)
_TILES_TYPE = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64())))
_OVERLAP_SCHEMA = pa.schema(
    {
        "key": _KEY_TYPE,
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": _TILES_TYPE,
    }
)


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds for matching documents against benchmark items.

    Tiles have at least ``min_match`` words; an item shorter than that must match in full as a single tile. A document
    matches an item if the tiles cover at least ``min_coverage`` of the item's words.
    """

    min_match: int = 5
    min_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "A tile needs at least one word, and the coverage must lie above 0 and at most at 1."
            )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``doc_id, item_id, coverage, tiles`` for each document and benchmark item (``item_id, text``) it matches.

    A tile is ``item_start, doc_start, length``, measured in words. Texts of any length are searched in full. Texts and
    items that are null or have no words match nothing. Both inputs are deduplicated on ID and text, and null IDs are
    passed through. The result is empty if either input is empty. Other columns are ignored.
    """
    return _compute_overlaps(docs, benchmark, tiling).select(
        "key.doc_id", "item_id", "coverage", "tiles"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Summarize `find_overlaps` as ``doc_id, contaminated, coverage, item_ids`` for every row, including duplicates.

    ``coverage`` is the maximum over the document's matching items, or zero for a clean document.
    """
    grouped = _compute_overlaps(docs, benchmark, tiling).groupBy("key")
    summary = grouped.agg(
        F.max("coverage").alias("coverage"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    joined = docs.select(document_key().alias("key")).join(
        _stage_lookup_table(summary), "key", "left"
    )
    return joined.select(
        "key.doc_id",
        F.isnotnull("coverage").alias("contaminated"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return the rows for which `find_overlaps` finds no match, unchanged."""
    contaminated = _stage_lookup_table(
        _compute_overlaps(docs, benchmark, tiling).select("key").distinct()
    )
    return unwrap_input_row(
        wrap_input_row(docs, key=document_key()).join(contaminated, "key", "left_anti")
    )


class _HashedTexts:
    """Texts stored as ragged arrays of word hashes and seeds, with one seed per n-gram of ``width`` words."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, width: int):
        self.words, self.bounds = words, bounds
        n_seeds = np.maximum(np.diff(bounds) - width + 1, 0)
        self.seed_bounds = lengths_to_offsets(n_seeds)
        starts = concat_ranges(bounds[:-1], n_seeds)
        self.seeds = words[starts]
        for offset in range(1, width):
            self.seeds = self.seeds * HASH_BASE + words[starts + offset]

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        word_bounds = self.bounds
        seed_bounds = self.seed_bounds
        return (
            self.words[word_bounds[row] : word_bounds[row + 1]],
            self.seeds[seed_bounds[row] : seed_bounds[row + 1]],
        )


class _SeedIndex:
    """An inverted index from seeds to the benchmark items whose minimum tile length is ``width``."""

    def __init__(
        self, ids: pa.Array, items: _HashedTexts, width: int, min_coverage: float
    ):
        self._ids = ids
        self._items = items
        self.width = width
        self._min_coverage = min_coverage
        self._places = np.argsort(items.seeds)
        self.seeds = items.seeds[self._places]

    @classmethod
    def of(cls, items: pa.StructArray, tiling: TilingConfig) -> Iterator["_SeedIndex"]:
        """Yield one index for each distinct seed width among the items."""
        words, bounds = _hash_words(items.field("text"))
        lengths = np.diff(bounds)
        widths = np.minimum(lengths, tiling.min_match)
        for width in np.unique(widths[widths > 0]).tolist():
            rows = np.flatnonzero(widths == width)
            hashed_items = _HashedTexts(
                words[concat_ranges(bounds[rows], lengths[rows])],
                lengths_to_offsets(lengths[rows]),
                width,
            )
            yield cls(
                items.field("item_id").take(rows),
                hashed_items,
                width,
                tiling.min_coverage,
            )

    def likely_rows(self, docs: _HashedTexts) -> np.ndarray:
        """Return the row indices of documents that share a seed with at least one item."""
        hits = np.flatnonzero(self._sieve[docs.seeds >> (64 - PREFILTER_BITS)])
        nearest = self.seeds[
            np.searchsorted(self.seeds, docs.seeds[hits], side="right") - 1
        ]
        return np.unique(
            np.searchsorted(
                docs.seed_bounds, hits[nearest == docs.seeds[hits]], side="right"
            )
            - 1
        )

    def overlaps(self, words: np.ndarray, seeds: np.ndarray) -> Iterator[dict]:
        """Yield ``item_id``, ``coverage`` and ``tiles`` for each item matched by a document's words and seeds."""
        sort_order = np.argsort(seeds)
        sorted_seeds = seeds[sort_order]
        for item_idx in self._candidates(seeds):
            item_words, item_seeds = self._items[item_idx]
            # Only words in shared seeds can be tiled. Keep one more word after each so that separate runs do not merge.
            positions = np.unique(
                sort_order[_find_sorted_matches(sorted_seeds, item_seeds), None]
                + np.arange(self.width + 1)
            )
            positions = positions[positions < len(words)]
            excerpt = np.where(
                np.diff(positions, append=len(words)) > 1,
                np.uint64(0),
                words[positions],
            )
            tiles = greedy_string_tiling(item_words, excerpt, self.width)
            coverage = sum(tile.length for tile in tiles) / len(item_words)
            if coverage >= self._min_coverage:
                doc_tiles = sorted(
                    tile._replace(doc_start=int(positions[tile.doc_start]))
                    for tile in tiles
                )
                yield {
                    "item_id": self._ids[item_idx].as_py(),
                    "coverage": coverage,
                    "tiles": doc_tiles,
                }

    def _candidates(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of items for which ``seeds`` cover enough words to reach the minimum coverage."""
        positions = np.sort(self._places[_find_sorted_matches(self.seeds, seeds)])
        item_indices = (
            np.searchsorted(self._items.seed_bounds, positions, side="right") - 1
        )
        newly_covered = np.minimum(
            np.diff(positions + item_indices * self.width, prepend=-self.width),
            self.width,
        )
        items, inverse = np.unique(item_indices, return_inverse=True)
        lengths = self._items.bounds[items + 1] - self._items.bounds[items]
        return items[
            np.bincount(inverse, newly_covered) / lengths >= self._min_coverage
        ]

    @cached_property
    def _sieve(self) -> np.ndarray:
        """A prefilter on the seeds' leading bits that avoids a binary search for nearly all corpus seeds."""
        prefilter = np.zeros(1 << PREFILTER_BITS, bool)
        prefilter[self.seeds >> (64 - PREFILTER_BITS)] = True
        return prefilter


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize and normalize the texts, returning a flat array of word hashes and the offsets of each text."""
    tokens = Words.of(pc.replace_substring_regex(texts, _UNSPACED_LETTER, r" \0 "))
    # Case-fold sharp s and final sigma explicitly, as these two letters do not round-trip through uppercase.
    folded = pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(tokens.vocabulary), "ß", "ss"), "ς", "σ"
    )
    normalized = tokens.spelled(
        pc.replace_substring_regex(folded, r"[^\pL\pM\pN]+", "")
    )
    return normalized.hashes(), normalized.bounds


def _find_sorted_matches(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return all indices in ``sorted_values`` whose value is in ``wanted``."""
    distinct = np.unique(wanted)
    starts = np.searchsorted(sorted_values, distinct)
    return concat_ranges(
        starts, np.searchsorted(sorted_values, distinct, side="right") - starts
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingConfig
) -> DataFrame:
    texts = docs.select(document_key().alias("key"), F.col("text").cast("string"))
    items = (
        benchmark.where(F.isnotnull("text"))
        .select(F.col("item_id").cast("long"), "text")
        .distinct()
    )
    size_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    join_fn = (
        _broadcast_join_overlaps
        if size_bytes <= MAX_BROADCAST_BYTES
        else _shuffle_join_overlaps
    )
    return join_fn(
        texts, items.select(F.struct("item_id", "text").alias("item")), tiling
    ).distinct()


def _broadcast_join_overlaps(
    texts: DataFrame, items: DataFrame, tiling: TilingConfig
) -> DataFrame:
    """Broadcast the items and match seeds map-side, in the tasks that read the documents."""
    broadcast_items = texts.sparkSession.sparkContext.broadcast(
        items.toArrow()["item"].combine_chunks()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = list(_SeedIndex.of(broadcast_items.value, tiling))
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                keys, words = batch["key"][block], _hash_words(batch["text"][block])
                for index in indexes:
                    docs = _HashedTexts(*words, index.width)
                    rows = index.likely_rows(docs)
                    matches = [
                        {"key": keys[row].as_py()} | overlap
                        for row in rows
                        for overlap in index.overlaps(*docs[row])
                    ]
                    yield pa.RecordBatch.from_pylist(matches, _OVERLAP_SCHEMA)

    return texts.mapInArrow(search_partition, from_arrow_schema(_OVERLAP_SCHEMA))


def _shuffle_join_overlaps(
    texts: DataFrame, items: DataFrame, tiling: TilingConfig
) -> DataFrame:
    """Shuffle-join on seeds to find candidate pairs, then tile each document against its candidate items."""
    items = stage(items.withColumn("number", F.monotonically_increasing_id()))
    pair_counts = (
        _shared_seeds(texts, items, tiling).groupBy("key", "number", "needed").count()
    )
    candidate_pairs = pair_counts.where(F.col("count") >= F.col("needed"))
    candidates = salted_join(
        stage(candidate_pairs.select("key", "number")),
        items,
        ["number"],
        ["key"],
        how="inner",
    )

    def tile_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                get_hashed_docs = cache(
                    partial(_HashedTexts, *_hash_words(batch["text"][block]))
                )
                matches = [
                    {"key": key.as_py()} | overlap
                    for row, (key, candidate_items) in enumerate(
                        zip(batch["key"][block], batch["items"][block])
                    )
                    for index in _SeedIndex.of(candidate_items.values, tiling)
                    for overlap in index.overlaps(*get_hashed_docs(index.width)[row])
                ]
                yield pa.RecordBatch.from_pylist(matches, _OVERLAP_SCHEMA)

    candidates_by_doc = candidates.groupBy("key").agg(
        F.collect_list("item").alias("items")
    )
    return texts.join(candidates_by_doc, "key").mapInArrow(
        tile_partition, from_arrow_schema(_OVERLAP_SCHEMA)
    )


def _shared_seeds(
    texts: DataFrame, items: DataFrame, tiling: TilingConfig
) -> DataFrame:
    """Return a ``key, number, needed`` row for each seed shared by a document and an item.

    ``needed`` is the minimum number of shared seeds required to match the item.

    A phrase found in m items and n documents would produce m * n rows. To limit this, prefix filtering drops each
    item's most frequent seeds (counted across items), as long as their words alone cannot reach the minimum coverage.
    Any matching document must therefore share one of the remaining seeds.
    """

    @F.arrow_udf("int")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.diff(_hash_words(texts[block])[1])
                    for block in iter_text_blocks(texts)
                ]
            )
        )

    n_words = F.col("n_words")
    width = F.least("n_words", F.lit(tiling.min_match))
    nonempty_items = stage(
        items.select("number", "item.text", count_words("item.text").alias("n_words"))
    ).where(n_words > 0)
    widths = nonempty_items.agg(F.collect_set(width)).first()[0] or [tiling.min_match]
    seed_array = F.coalesce(*(F.when(width == w, _seed_hashes([w])) for w in widths))
    item_seeds = stage(
        nonempty_items.select(
            "number", "n_words", F.posexplode_outer(seed_array).alias("place", "seed")
        )
    )
    grouped = with_group_aggregates(
        item_seeds, ["seed"], ["number", "place"], uses=F.count("*")
    ).groupBy("number", "n_words")
    seed_lists = grouped.agg(
        *(
            collect_ordered_list(name, by="place").alias(name)
            for name in ("seed", "uses")
        )
    )

    def max_seed_freq(word_pos: Column) -> Column:
        return F.array_max(
            F.slice(
                "uses",
                F.greatest(word_pos - width + 1, F.lit(1)),
                F.least(word_pos, width),
            )
        )

    min_words = F.greatest(F.ceil(n_words * tiling.min_coverage - 1e-9), F.lit(1)).cast(
        "int"
    )
    ranked = seed_lists.withColumn(
        "by_word",
        F.sort_array(
            F.transform(F.sequence(F.lit(1), n_words), max_seed_freq), asc=False
        ),
    )
    freq_cutoff = F.element_at("by_word", min_words)
    min_seeds = F.ceil(
        (min_words - F.array_position("by_word", freq_cutoff) + 1) / width
    ).alias("needed")
    seed_freqs = ranked.select(
        "number",
        min_seeds,
        freq_cutoff.alias("most_uses"),
        F.inline(F.arrays_zip("seed", "uses")),
    )
    doc_seeds = texts.select(
        "key", F.explode_outer(F.array_distinct(_seed_hashes(widths))).alias("seed")
    )
    # Both sides are plain shuffles, so Spark can split the skewed partitions of seeds that occur in many documents.
    return doc_seeds.join(seed_freqs.where("uses <= most_uses"), "seed").select(
        "key", "number", "needed"
    )


def _seed_hashes(widths: list[int]) -> Column:
    """Return an array of the ``text`` column's seeds for all the given ``widths``."""

    @F.arrow_udf("array<array<long>>")
    def compute_seeds(texts: pa.Array) -> pa.Array:
        def hash_block(block: pa.Array) -> pa.Array:
            words = _hash_words(block)
            hashed_by_width = (_HashedTexts(*words, width) for width in widths)
            seed_lists = pa.concat_arrays(
                [
                    to_list_array(hashed.seed_bounds, hashed.seeds.view(np.int64))
                    for hashed in hashed_by_width
                ]
            )
            text_order = np.arange(len(seed_lists)).reshape(len(widths), -1).T.ravel()
            return to_list_array(
                np.arange(len(block) + 1) * len(widths), seed_lists.take(text_order)
            )

        return pa.concat_arrays(
            [hash_block(texts[block]) for block in iter_text_blocks(texts)]
        )

    return F.flatten(compute_seeds("text"))


def _stage_lookup_table(df: DataFrame) -> DataFrame:
    return broadcast_if_small(stage(df.hint("rebalance")))
