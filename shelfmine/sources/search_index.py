"""A persistent trigram index of the library's lines, for exact literal and regex search.

Lines are hash-partitioned into volumes (shards of a few megabytes) and numbered. Each trigram has one posting list per
volume. A search selects candidate lines by its rarest trigrams, then verifies them against the text. The text and
postings tables are sorted and written with small Parquet pages, so a selective search skips almost all of both. Each
load atomically indexes only its new lines, in new volumes. Concurrent loads are not supported.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmine.functions.patterns import extract_required_literals
from shelfmine.operators.lines import deduplicate_lines
from shelfmine.operators.ranking import limit_per_group
from shelfmine.operators.skew import broadcast_if_small, is_broadcastable
from shelfmine.sources.results import list_completed_runs, new_run
from shelfmine.workspace import stage

SEARCH_KEY = ["kind", "pattern"]
SEARCH_KINDS = LITERAL, REGEX = "literal", "regex"

BYTES_PER_VOLUME = 2 << 20
# A line ID is its volume followed by SLOT_BITS slot bits. IDs that differ only in the low PAGE_BITS bits share a page.
SLOT_BITS, PAGE_BITS = 24, 7
TRIGRAMS_PER_SEARCH = 3
# Maximum number of trigrams or pages to push down as a scan filter. Above this, fall back to a full scan and join.
MAX_LISTED = 400
# Number of salt buckets for joining pages to the searches that cannot be filtered by trigram.
LANES = 256

# A trigram packs three 21-bit code points, each offset by one. Zero pads the end of a line; all ones is a wildcard.
_CHAR_BITS = 21
_SUFFIX_MASKS = {1: (1 << 2 * _CHAR_BITS) - 1, 2: (1 << _CHAR_BITS) - 1, 3: 0}
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 1 << PAGE_BITS,
    "parquet.block.size": 16 << 20,
    "compression": "zstd",
}
# Enable Parquet delta encoding, which stores ascending integers in a few bits each.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}
# Parquet page skipping is exact only for IN filters with up to this many values.
_MAX_IN_FILTER_VALUES = 10


class SearchResults(NamedTuple):
    """Search matches and scan statistics.

    ``matches`` has ``kind, pattern, book_id, line_no, text`` for each matching line of each search.
    ``reading`` is one row with the ``lines`` and ``bytes`` of text scanned, and the index totals prefixed ``stored_``.
    """

    matches: DataFrame
    reading: DataFrame


@dataclass(frozen=True)
class SearchIndex:
    """A trigram index stored in ``folder``."""

    spark: SparkSession
    folder: str

    def add(self, downloads_df: DataFrame) -> None:
        """Index the new ``book_id, line_no, text`` rows. Rows with null text can never match and are skipped."""
        lines = deduplicate_lines(downloads_df.filter(F.isnotnull("text")))
        first_volume = 0
        if list_completed_runs(self.spark, self.folder):
            lines = lines.join(self._table("text"), ["book_id", "line_no"], "left_anti")
            first_volume = self.size().first().volumes
        lines = stage(lines)
        size = _count_lines_and_bytes(lines).first()
        if first_volume and not size.lines:
            return
        num_volumes = max(math.ceil((size.bytes + size.lines) / BYTES_PER_VOLUME), 1)
        volume = first_volume + F.pmod(
            F.xxhash64("book_id", F.shiftright("line_no", PAGE_BITS)),
            F.lit(num_volumes),
        )
        slot = (
            F.row_number().over(
                Window.partitionBy("volume").orderBy("book_id", "line_no")
            )
            - 1
        )
        numbered_df = (
            lines.withColumn("volume", volume)
            .withColumn("slot", slot)
            .withColumn("page", _page_id())
        )
        with new_run(self.spark, self.folder) as run:
            text_df = run.write("text", numbered_df, **_SMALL_PAGE_OPTIONS).select(
                "volume", "slot", "text"
            )
            postings = text_df.groupBy("volume").applyInArrow(
                _build_postings, "gram long, volume long, n int, slots array<int>"
            )
            run.write(
                "postings",
                postings.sortWithinPartitions("gram", "volume"),
                **_SMALL_PAGE_OPTIONS,
                **_DELTA_ENCODING_OPTIONS,
            )
            run.write(
                "size",
                _count_lines_and_bytes(text_df).withColumn(
                    "volumes", F.lit(num_volumes).cast("long")
                ),
            )

    def size(self) -> DataFrame:
        """Return one row with the total ``lines``, ``bytes`` and ``volumes`` across all loads."""
        return self._table("size").agg(
            *(F.sum(name).alias(name) for name in ("lines", "bytes", "volumes"))
        )

    def answer(self, searches: DataFrame) -> SearchResults:
        """Run a table of ``kind, pattern`` searches, returning the same matches as a full scan.

        ``kind`` is ``literal`` or ``regex`` (see `SEARCH_KINDS`). Patterns are case-sensitive and match anywhere in a
        line's raw text. Searches are deduplicated, and those with a null pattern are ignored.
        """
        searches = searches.select(SEARCH_KEY).dropna(subset="pattern").distinct()
        searches = stage(searches.withColumn("branches", _required_ngrams(*SEARCH_KEY)))
        if invalid_search := searches.filter(F.isnull("branches")).first():
            raise ValueError(
                f"A search must be of a kind in {SEARCH_KINDS}, not {invalid_search.kind!r}."
            )
        candidates = stage(self._candidates(searches))
        full_scan_searches = broadcast_if_small(searches).filter("size(branches) = 0")
        text_df = self._table("text")
        page_ids = _collect_distinct_if_small(candidates.select(_page_id()))
        if page_ids is not None and full_scan_searches.isEmpty():
            text_df = text_df.filter(_isin_chunked("page", page_ids))
        salted_searches = full_scan_searches.select(
            *SEARCH_KEY, F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))).alias("lane")
        )
        candidate_lines = text_df.join(candidates, ["volume", "slot"]).unionByName(
            text_df.withColumn("lane", F.pmod(F.hash("page"), F.lit(LANES)))
            .join(salted_searches, "lane")
            .drop("lane")
        )
        is_match = F.when(
            F.col("kind") == LITERAL, F.contains("text", "pattern")
        ).otherwise(F.rlike("text", "pattern"))
        index_totals = {
            f"stored_{name}": self.size().select(name).scalar()
            for name in ("lines", "bytes")
        }
        matches = candidate_lines.filter(is_match).select(
            *SEARCH_KEY, "book_id", "line_no", "text"
        )
        return SearchResults(
            matches, _count_lines_and_bytes(text_df).withColumns(index_totals)
        )

    def _candidates(self, searches: DataFrame) -> DataFrame:
        """Return ``kind, pattern, volume, slot`` for lines containing the rarest trigrams of any branch of a search."""
        branches = searches.select(
            *SEARCH_KEY, F.posexplode("branches").alias("branch", "keys")
        )
        num_required = F.least(F.size("keys"), F.lit(TRIGRAMS_PER_SEARCH)).alias(
            "wanted"
        )
        required_keys = branches.select(
            *SEARCH_KEY, "branch", num_required, F.explode("keys").alias("key")
        )
        postings = self._table("postings")
        if (
            keys := _collect_distinct_if_small(required_keys.select("key"))
        ) is not None:
            prefix_ranges = [
                (key & ~mask, key)
                for key in keys
                for mask in _SUFFIX_MASKS.values()
                if mask and key & mask == mask
            ]
            range_filters = (F.col("gram").between(*bounds) for bounds in prefix_ranges)
            postings = postings.filter(
                reduce(operator.or_, range_filters, _isin_chunked("gram", keys))
            )
        lookup_keys = F.array(
            *(F.col("gram").bitwiseOR(mask) for mask in _SUFFIX_MASKS.values())
        )
        postings = postings.withColumn("key", F.explode(lookup_keys))
        key_counts = required_keys.join(
            postings.groupBy("key").agg(F.sum("n").alias("lines")), "key", "left"
        )
        rarest_keys = stage(
            limit_per_group(
                key_counts,
                ["lines", "key"],
                TRIGRAMS_PER_SEARCH,
                by=[*SEARCH_KEY, "branch"],
            )
        )
        # A literal under three characters is its branch's only key and matches any trigram with that prefix.
        single_key_gram = F.when(F.col("wanted") == 1, F.col("gram"))
        if is_broadcastable(rarest_keys):
            # Shuffle only the required posting lists, and each only once, however many searches share it.
            postings = postings.join(
                F.broadcast(rarest_keys), "key", "left_semi"
            ).repartition("volume")
        grouped = (
            broadcast_if_small(rarest_keys)
            .join(postings, "key")
            .groupBy(*SEARCH_KEY, "branch", "wanted", "volume", single_key_gram)
        )
        matched_df = grouped.agg(F.collect_list("slots").alias("lists")).filter(
            F.size("lists") == F.col("wanted")
        )
        common_slots = F.aggregate(
            F.slice("lists", 2, F.col("wanted")), F.get("lists", 0), F.array_intersect
        )
        return matched_df.select(
            *SEARCH_KEY, "volume", F.explode(common_slots).alias("slot")
        ).distinct()

    def _table(self, table_name: str) -> DataFrame:
        runs = list_completed_runs(self.spark, self.folder)
        if not runs:
            raise FileNotFoundError(f"There is no search index in {self.folder}.")
        return self.spark.read.parquet(*(run.path(table_name) for run in runs))


def _page_id() -> Column:
    return F.shiftright(F.shiftleft("volume", SLOT_BITS) + F.col("slot"), PAGE_BITS)


def _count_lines_and_bytes(lines: DataFrame) -> DataFrame:
    return lines.agg(
        F.count("*").alias("lines"),
        F.zeroifnull(F.sum(F.octet_length("text"))).alias("bytes"),
    )


def _collect_distinct_if_small(values: DataFrame) -> list[int] | None:
    """Collect the distinct values of a single column, or return None if there are more than `MAX_LISTED`."""
    distinct_values = [value for (value,) in values.distinct().take(MAX_LISTED + 1)]
    return distinct_values if len(distinct_values) <= MAX_LISTED else None


def _isin_chunked(column: str, values: list[int]) -> Column:
    chunks = (
        values[start : start + _MAX_IN_FILTER_VALUES]
        for start in range(0, len(values), _MAX_IN_FILTER_VALUES)
    )
    return reduce(operator.or_, map(F.col(column).isin, chunks), F.lit(False))


def _extract_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram starting at each character of ``texts``, and the index of the text it came from."""
    text_idx = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    offsets = np.arange(len(text_idx)) + 2 * text_idx
    codes = np.zeros(len(text_idx) + 2 * len(texts), np.int64)
    codes[offsets] = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4") + 1
    return (
        codes[offsets] << 2 * _CHAR_BITS
        | codes[offsets + 1] << _CHAR_BITS
        | codes[offsets + 2],
        text_idx,
    )


def _build_postings(volume: pa.Table) -> pa.Table:
    volume = volume.sort_by("slot")
    grams, line_idx = _extract_trigrams(volume["text"].to_pylist())
    grouped = pa.table({"gram": grams, "slot": volume["slot"].take(line_idx)}).group_by(
        ["gram", "slot"], use_threads=False
    )
    postings = (
        grouped.aggregate([])
        .group_by("gram", use_threads=False)
        .aggregate([("slot", "count"), ("slot", "list")])
    )
    metadata_cols = {
        "volume": pa.repeat(volume["volume"][0], len(postings)),
        "n": postings["slot_count"].cast(pa.int32()),
    }
    return pa.table(
        {"gram": postings["gram"]} | metadata_cols | {"slots": postings["slot_list"]}
    )


def _required_ngrams(kind: str, pattern: str) -> Column:
    """Return the n-gram keys that a match must contain, for each branch of the pattern.

    The result is an empty array if any line could match, and null if the kind is invalid.
    """

    def get_ngram_keys(texts: list[str]) -> list[int]:
        longest = max(texts, key=len)
        if len(longest) < 3:
            return [
                int(_extract_trigrams([longest])[0][0]) | _SUFFIX_MASKS[len(longest)]
            ]
        return sorted(
            {
                gram
                for gram in _extract_trigrams(texts)[0].tolist()
                if gram & _SUFFIX_MASKS[2]
            }
        )

    def get_branch_keys(kind: str, pattern: str) -> list[list[int]] | None:
        branches = (
            [[pattern] if pattern else []]
            if kind == LITERAL
            else extract_required_literals(pattern)
        )
        return (
            None
            if kind not in SEARCH_KINDS
            else list(map(get_ngram_keys, branches)) if all(branches) else []
        )

    @F.arrow_udf("array<array<long>>")
    def required_ngrams_udf(kinds: pa.Array, patterns: pa.Array) -> pa.Array:
        return pa.array(
            map(get_branch_keys, kinds.to_pylist(), patterns.to_pylist()),
            pa.list_(pa.list_(pa.int64())),
        )

    return required_ngrams_udf(kind, pattern)
