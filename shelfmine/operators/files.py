"""Process raw book files: split lines and chapters, locate licence markers and select the latest version.

Each file is a single row, so its lines are processed as an array column without a shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmine.operators.screening import ValidationResult, validate_rows


@dataclass(frozen=True)
class BoilerplatePatterns:
    """Regex patterns for the last header line, the first footer line and credit paragraphs."""

    header_end: str = r"^\*\*\* START OF"
    footer_start: str = r"^\*\*\* END OF"
    credit: str = "^(?:Produced by|Prepared by|Transcriber)"


def split_lines(text: Column | str) -> Column:
    """Split text into an array of lines, removing the byte order mark and line endings. Return null if it is empty."""
    body = F.regexp_replace(text, r"\A\ufeff|\r?\n\z", "")
    return F.when(~F.rlike(text, F.lit(r"\A\ufeff?\z")), F.split(body, r"\r?\n"))


def explode_lines(files: DataFrame) -> DataFrame:
    """Return one row per line, with the file's other columns, a 0-based ``line_no`` and the line as ``text``."""
    return _explode_numbered_lines(
        files, split_lines("text"), [name for name in files.columns if name != "text"]
    )


def locate_markers(
    files: DataFrame, patterns: BoilerplatePatterns = BoilerplatePatterns()
) -> DataFrame:
    """Add ``lines`` and the line numbers of the two licence markers, ``start_line`` and ``end_line``.

    Each is null if its marker is missing. The search for the footer starts after the header.
    """
    files = files.withColumn("lines", split_lines("text"))
    files = files.withColumn(
        "start_line", _first_match_index(F.col("lines"), patterns.header_end)
    )
    after_header = F.slice("lines", _body_start() + 1, F.array_size("lines"))
    return files.withColumn(
        "end_line",
        _body_start() + _first_match_index(after_header, patterns.footer_start),
    )


def strip_boilerplate(
    files: DataFrame, patterns: BoilerplatePatterns = BoilerplatePatterns()
) -> DataFrame:
    """Like `explode_lines`, but drop the header, footer, leading credits, and leading and trailing blank lines."""
    body_end = F.coalesce("end_line", F.array_size("lines"))
    bodies = locate_markers(files, patterns).withColumn(
        "body", F.slice("lines", _body_start() + 1, body_end - _body_start())
    )
    is_content_start = F.zip_with(
        "body",
        F.array_prepend("body", ""),
        lambda line, previous: _has_text(line)
        & ~_has_text(previous)
        & ~line.rlike(patterns.credit),
    )
    last_nonblank = F.array_max(
        F.transform("body", lambda line, index: F.when(_has_text(line), index + 1))
    )
    with_bounds = bodies.withColumns(
        {"first": F.array_position(is_content_start, True), "last": last_nonblank}
    )
    content = F.when(
        F.col("first") > 0, F.slice("body", "first", F.col("last") - F.col("first") + 1)
    )
    return _explode_numbered_lines(
        with_bounds, content, [name for name in files.columns if name != "text"]
    )


def split_file_chapters(
    files: DataFrame,
    heading_pattern: str = "(?i)chapter ",
    patterns: BoilerplatePatterns = BoilerplatePatterns(),
) -> DataFrame:
    """Split each file, up to its footer, into ``doc_id, chapter, text`` at lines starting with ``heading_pattern``."""
    with_lines = files.select("doc_id", split_lines("text").alias("lines"))
    body_end = F.coalesce(
        _first_match_index(F.col("lines"), patterns.footer_start), F.array_size("lines")
    )
    body = F.array_join(F.array_prepend(F.slice("lines", 1, body_end), ""), "\n")
    parts = with_lines.select(
        "doc_id",
        F.posexplode(F.split(body, rf"\n(?={heading_pattern})")).alias(
            "chapter", "text"
        ),
    )
    return parts.filter(F.col("chapter") > 0).withColumn(
        "chapter", F.col("chapter").cast("long")
    )


def validate_files(files: DataFrame) -> ValidationResult:
    """Reject files with a null ``book_id`` or with null or empty text."""
    is_empty = F.col("text").isNull() | (F.col("text") == "")
    return validate_rows(
        files, F.when(F.col("book_id").isNull(), "no book").when(is_empty, "no text")
    )


def current_files(files: DataFrame, **aggs: Column) -> DataFrame:
    """Return the latest file per book, with any ``aggs`` computed over all its files. Ties use the highest ``doc_id``."""
    order_cols = ["modified_at", "doc_id"]
    other_cols = [
        name for name in files.columns if name not in {"book_id", *order_cols, *aggs}
    ]
    latest = files.groupBy("book_id").agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_file"),
        *[agg.alias(name) for name, agg in aggs.items()],
    )
    return latest.select("book_id", "_file.*", *aggs)


def _explode_numbered_lines(
    files: DataFrame, lines: Column, keep_cols: list[str]
) -> DataFrame:
    exploded = files.select(*keep_cols, F.posexplode(lines).alias("line_no", "text"))
    return exploded.withColumn("line_no", F.col("line_no").cast("long"))


def _first_match_index(lines: Column, pattern: str) -> Column:
    """Return the 0-based index of the first line matching ``pattern``, or null if none matches."""
    return F.array_min(
        F.transform(lines, lambda line, index: F.when(line.rlike(pattern), index))
    ).cast("long")


def _body_start() -> Column:
    return F.coalesce(F.col("start_line") + 1, F.lit(0))


def _has_text(line: Column) -> Column:
    return line.rlike(r"[^ \t]")
