"""Order-dependent work on the lines of books.

A single book may be a large part of the corpus, so nothing here gathers a book's lines in one task. Lines
are partitioned into blocks of consecutive line numbers. Windows run inside a block, and what has to cross
a block boundary travels in a side table of one row per block. That table is cut up in the same way, into
volumes of consecutive blocks, so that only one row per volume of a book ever meets in a task.

``downloads`` stands for ``book_id, line_no, text`` rows in any order, in which a line may be repeated. Rows that
already have their ``block``, as those of a store do, are taken to be distinct and are left where they are.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfmine.workspace import materialize

BLOCK_BITS = 12
BLOCK_KEY = ["book_id", "block"]
VOLUME_BITS = 16
VOLUME_KEY = ["book_id", "volume"]
MAX_BROADCAST_BYTES = 32 << 20


class _BlockCarry(NamedTuple):
    """What a block takes over from the blocks ahead of it: how it is aggregated, and which way is ahead."""

    combine: Callable[[str], Column]
    order: Callable[[str], Column] = F.asc_nulls_first

    def over(self, column: str, group: Sequence[str]) -> Column:
        in_order = Window.partitionBy(*group).orderBy(self.order("block"))
        return self.combine(column).over(
            in_order.rowsBetween(Window.unboundedPreceding, -1)
        )


def deduplicate_lines(downloads: DataFrame) -> DataFrame:
    """Each line once. Copies collapse inside every task before the shuffle."""
    return (
        downloads.drop("block")
        if "block" in downloads.columns
        else downloads.distinct()
    )


def line_block_id() -> Column:
    """The block that a line belongs to."""
    return F.shiftright("line_no", BLOCK_BITS).alias("block")


def deduplicate_into_blocks(downloads: DataFrame) -> DataFrame:
    """Each line once, with its ``block`` and partitioned by it.

    Gathering each block as a set removes copies before the shuffle and leaves the lines where the
    windows need them, so the text is shuffled only once. A set holds at most ``2 ** BLOCK_BITS`` lines.
    """
    if "block" in downloads.columns:
        return downloads
    line = F.struct(*[name for name in downloads.columns if name != "book_id"])
    blocks = downloads.groupBy("book_id", line_block_id()).agg(
        F.collect_set(line).alias("lines")
    )
    # A join would push this filter down on one side only, and the two sides could no longer share the shuffle.
    keyed = blocks.filter(F.col("book_id").isNotNull() & F.col("block").isNotNull())
    return keyed.select(*BLOCK_KEY, F.inline("lines"))


def with_running_total(lines: DataFrame, name: str, value: Column) -> DataFrame:
    """Add to blocked lines the sum of ``value`` from the start of the book through each line."""
    carried = _aggregate_across_blocks(
        lines.groupBy(*BLOCK_KEY).agg(F.sum(value).alias("_carried")),
        _carried=_BlockCarry(F.sum),
    )
    within_block = F.sum(value).over(
        _block_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lines.withColumn(name, within_block)
        .join(carried.filter(F.col("_carried") != 0), BLOCK_KEY, "left")
        .withColumn(name, F.zeroifnull(name) + F.zeroifnull("_carried"))
        .drop("_carried")
    )


def with_adjacent_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add to blocked lines the structs ``before`` and ``after``: ``columns`` of the adjacent lines."""
    line = F.struct("line_no", *columns)
    in_block = _block_window()
    edges = lines.groupBy(*BLOCK_KEY).agg(
        F.max(line).alias("_before_block"), F.min(line).alias("_after_block")
    )
    adjacent = _aggregate_across_blocks(
        edges,
        _before_block=_BlockCarry(F.max),
        _after_block=_BlockCarry(F.min, F.desc_nulls_first),
    )
    return (
        lines.withColumns(
            {"before": F.lag(line).over(in_block), "after": F.lead(line).over(in_block)}
        )
        .join(adjacent, BLOCK_KEY, "left")
        .withColumns(
            {
                "before": F.coalesce("before", "_before_block"),
                "after": F.coalesce("after", "_after_block"),
            }
        )
        .drop("_before_block", "_after_block")
    )


def join_book_metadata(
    downloads: DataFrame, books: DataFrame, how: str = "inner"
) -> DataFrame:
    """Each line once, with the columns of its row in ``books``. ``how="left"`` keeps lines without one.

    A list of books measured to be small is broadcast, which discards unwanted lines before the shuffle.
    A larger one is joined block by block, which splits the large books.
    """
    books = materialize(books)
    size = books.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    if size <= MAX_BROADCAST_BYTES:
        if how == "inner":
            downloads = downloads.join(F.broadcast(books), "book_id", "left_semi")
        return _deduplicate_by_block(downloads).join(F.broadcast(books), "book_id", how)
    blocks = (
        downloads.select("book_id", line_block_id()).distinct().join(books, "book_id")
    )
    return deduplicate_into_blocks(downloads).join(blocks, BLOCK_KEY, how).drop("block")


def _deduplicate_by_block(downloads: DataFrame) -> DataFrame:
    """`distinct_lines` with each block in one task, which can then add up its words before they are shuffled.

    Lines that lack a book or a number are in no block, and are spread by their content.
    """
    if "block" in downloads.columns:
        return downloads.drop("block")
    block = F.coalesce(
        F.when(F.col("book_id").isNotNull(), line_block_id()),
        F.xxhash64(*downloads.columns),
    )
    line = F.struct(*[name for name in downloads.columns if name != "book_id"])
    blocks = downloads.groupBy("book_id", block.alias("block")).agg(
        F.collect_set(line).alias("lines")
    )
    return blocks.select("book_id", F.inline("lines"))


def _block_window() -> WindowSpec:
    return Window.partitionBy(*BLOCK_KEY).orderBy("line_no")


def _aggregate_across_blocks(blocks: DataFrame, **carries: _BlockCarry) -> DataFrame:
    """Replace the named columns of a row per block by their aggregates over the book's blocks ahead of it."""

    def carried_within(group: Sequence[str], rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: carry.over(name, group) for name, carry in carries.items()}
        )

    # Both uses below read the same columns from this shuffle, so the blocks are summed up only once.
    blocks = blocks.withColumn(
        "volume", F.shiftright("block", VOLUME_BITS)
    ).repartition(*VOLUME_KEY)
    totals = [carry.combine(name).alias(name) for name, carry in carries.items()]
    volumes = blocks.groupBy(*VOLUME_KEY).agg(F.min("block").alias("block"), *totals)
    # What a volume takes over from the others enters it as a row without a block, which sorts first.
    openings = carried_within(["book_id"], volumes).drop("block")
    opened = blocks.unionByName(openings, allowMissingColumns=True)
    return carried_within(VOLUME_KEY, opened).dropna(subset="block").drop("volume")
