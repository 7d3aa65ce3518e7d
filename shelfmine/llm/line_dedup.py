"""Deduplication of repeated runs of lines, using only built-in Spark expressions.

Texts are split into chunks of a few lines by content-defined chunking, at the local minima of a rolling hash over the
line hashes (Bjørner, Blass and Gurevich 2010). A boundary depends only on the surrounding lines, so a passage is
split the same way wherever it appears, and its interior chunks match in every text that contains it.

Chunk hashes are counted first. Only documents with a duplicate hash have their chunks shuffled for a byte-for-byte
comparison and are then rebuilt.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmine.llm.rows import wrap_input_row, document_key, unwrap_input_row
from shelfmine.operators.skew import is_broadcastable, salted_join
from shelfmine.workspace import stage


@dataclass(frozen=True)
class ChunkingConfig:
    """The rolling hash covers ``window`` lines, and a boundary is its minimum within ``radius`` lines on either side.

    Chunks have more than ``radius`` lines, unless the whole text is shorter, and ``2 * radius + 1`` on average. Only
    chunks with at least two non-blank lines and at least ``min_bytes`` bytes are eligible for removal.
    """

    window: int = 2
    radius: int = 1
    min_bytes: int = 0

    def __post_init__(self) -> None:
        if not (1 <= self.window <= 64 and self.radius >= 1):
            raise ValueError(
                "The window must cover 1 to 64 lines, and the radius at least one."
            )


def remove_duplicate_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove chunks from each row's ``text`` that are byte-identical to an earlier chunk in the corpus.

    Chunks are ordered by document id, then by position. Adds ``n_lines`` (before removal), ``n_removed_lines`` and
    ``n_removed_chars``, replacing existing columns with those names. All rows are kept and remaining text is unchanged.

    A null text stays null and has zero lines. Empty and single-line texts of any length are never changed, and a text
    whose chunks are all removed becomes empty. Null ids sort last, and ties on id are broken by a hash of the text.
    Rows with the same id and text count as one document and get the same result. Empty input produces empty output.
    """
    candidates = _find_duplicate_candidates(docs, chunking)
    rows = wrap_input_row(docs, key=document_key())
    if is_broadcastable(candidates):
        flagged = rows.join(F.broadcast(candidates), "key", "left")
    else:
        # Stage the join so the texts are shuffled only once, even though they are read three times.
        flagged = stage(rows.join(candidates, "key", "left"))
    retained_lines = F.flatten(
        F.transform(
            "spans", lambda span: F.slice("lines", span.first_line + 1, span.n_lines)
        )
    )
    spans = _find_first_occurrence_spans(
        flagged.filter("is_suspect").select("row.doc_id", "row.text"), chunking
    )
    with_spans = (
        flagged.filter("is_suspect")
        .join(spans, "key", "left")
        .withColumns(
            {
                "lines": F.split("row.text", "\n"),
                "spans": F.coalesce("spans", F.array()),
            }
        )
    )
    rebuilt = with_spans.select(
        "row", F.size("lines").alias("total"), retained_lines.alias("kept")
    )
    deduplicated = rebuilt.select(
        "row", F.array_join("kept", "\n"), "total", F.col("total") - F.size("kept")
    )
    n_lines = F.zeroifnull(F.array_size(F.split("row.text", "\n")))
    unchanged = flagged.filter(F.isnull("is_suspect")).select(
        "row", "row.text", n_lines, F.lit(0)
    )
    combined = unchanged.union(deduplicated).toDF(
        "row", "text", "n_lines", "n_removed_lines"
    )
    n_removed_chars = F.when(
        F.col("n_removed_lines") > 0, F.length("row.text") - F.length("text")
    ).otherwise(0)
    counts = {
        "n_lines": F.col("n_lines"),
        "n_removed_lines": F.col("n_removed_lines"),
        "n_removed_chars": n_removed_chars,
    }
    return unwrap_input_row(
        combined.withColumns({name: n.cast("long") for name, n in counts.items()}),
        ["text", *counts],
    )


def chunk_lines(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return one row per chunk: the document ``key``, ``first_line`` (zero-based), ``n_lines`` and ``chunk``."""
    # Each array is a column that the next step references twice. Otherwise Spark would recompute it for every element.
    lines = docs.select(
        document_key().alias("key"), F.split("text", "\n").alias("lines")
    )
    with_hashes = lines.withColumn(
        "hashes", F.transform("lines", lambda line: F.xxhash64(line))
    )
    with_rolling_hashes = with_hashes.withColumn(
        "rolling", _rolling_hashes(F.col("hashes"), chunking.window)
    )
    boundaries = _local_minima(F.col("rolling"), chunking.radius)
    with_boundaries = with_rolling_hashes.withColumn(
        "edges", F.concat(F.array(F.lit(0)), boundaries, F.array(F.size("lines")))
    )

    def build_chunk(end: Column, index: Column) -> Column:
        start = F.get("edges", index)
        text = F.array_join(F.slice("lines", start + 1, end - start), "\n")
        return F.struct(
            start.alias("first_line"),
            (end - start).alias("n_lines"),
            text.alias("chunk"),
        )

    return with_boundaries.select(
        "key", F.inline(F.transform(F.slice("edges", 2, F.size("edges")), build_chunk))
    )


def _is_removable(chunking: ChunkingConfig) -> Column:
    return (F.octet_length("chunk") >= chunking.min_bytes) & F.btrim(
        "chunk", F.lit(" \t\n\v\f\r")
    ).contains("\n")


def _find_duplicate_candidates(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Stage and return ``key, is_suspect`` for documents with a removable chunk whose hash occurs more than once."""
    chunks = chunk_lines(docs, chunking).filter(_is_removable(chunking))
    hashes = stage(chunks.select("key", F.xxhash64("chunk").alias("hash")))
    duplicate_hashes = (
        hashes.groupBy("hash").agg(F.count("*").alias("copies")).filter("copies > 1")
    )
    keys = (
        salted_join(
            hashes,
            stage(duplicate_hashes),
            ["hash"],
            ["key"],
            size="copies",
            how="inner",
        )
        .select("key")
        .distinct()
    )
    return stage(keys.withColumn("is_suspect", F.lit(True)).hint("rebalance"))


def _find_first_occurrence_spans(
    docs: DataFrame, chunking: ChunkingConfig
) -> DataFrame:
    """Return ``key, spans``: each retained chunk's ``first_line`` and ``n_lines``, for documents that retain any."""
    location = F.struct("key", "first_line", "n_lines").alias("place")
    content = F.when(_is_removable(chunking), F.col("chunk").cast("binary")).alias(
        "content"
    )
    # The hash makes sorting cheap, and the bytes determine equality. Each non-removable chunk forms its own group.
    # With partial aggregation each task shuffles only its earliest copy of a chunk, so frequent chunks cause no skew.
    chunks = chunk_lines(docs, chunking).select(location, content)
    by_content = chunks.groupBy(
        F.xxhash64("content"), "content", F.when(F.isnull("content"), F.col("place"))
    )
    first_occurrences = by_content.agg(F.min("place").alias("place")).select("place.*")
    return first_occurrences.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("first_line", "n_lines"))).alias("spans")
    )


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute a cyclic polynomial hash of the window ending at each line, rotating line hashes by one bit per step."""

    def hash_window(value: Column, index: Column) -> Column:
        for lag in range(1, window):
            lagged_hash = F.coalesce(F.get(hashes, index - lag), F.lit(0))
            value = value.bitwiseXOR(
                F.shiftleft(lagged_hash, lag).bitwiseOR(
                    F.shiftrightunsigned(lagged_hash, 64 - lag)
                )
            )
        return value

    return F.transform(hashes, hash_window)


def _local_minima(rolling_hashes: Column, radius: int) -> Column:
    """Return the line offset of each chunk boundary, skipping any that would leave a short chunk at either end."""

    def get_boundary_after(value: Column, index: Column) -> Column:
        is_minimum = index.between(radius, F.size(rolling_hashes) - radius - 2)
        for step in range(1, radius + 1):
            is_minimum &= (value < F.get(rolling_hashes, index - step)) & (
                value <= F.get(rolling_hashes, index + step)
            )
        return F.when(is_minimum, index + 1)

    return F.array_compact(F.transform(rolling_hashes, get_boundary_after))
