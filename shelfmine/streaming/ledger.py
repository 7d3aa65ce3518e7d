"""Cross-batch line deduplication using a persisted bitmap for each span of 64 lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmine.operators.skew import null_safe_join
from shelfmine.streaming.runner import StreamJob

SPAN_BITS = 6
SPAN_LINES = 1 << SPAN_BITS
SPAN_KEY = ["book_id", "span"]


class SeenLineTracker:
    """Track processed lines in a ``seen`` bitmap. ``fresh`` marks those first seen in the batch that wrote the row."""

    def __init__(self, job: StreamJob):
        self._spans = job.table(
            "seen_lines",
            "book_id bigint, span bigint, seen bigint, fresh bigint",
            key=SPAN_KEY,
        )

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record a batch and return its deduplicated, previously unseen lines. A retry returns the same lines."""
        lines = batch_df.select("*", line_span_id())
        batch_bitmaps = lines.groupBy(*SPAN_KEY).agg(
            F.bit_or(line_bitmask()).alias("arrived")
        )
        stored_bitmaps = self._spans.read_buckets(batch_df, before=batch_id).select(
            *SPAN_KEY, "seen"
        )
        seen_bits = F.zeroifnull("seen")
        batch_bits = F.col("arrived")
        spans = null_safe_join(batch_bitmaps, stored_bitmaps, SPAN_KEY, "left").select(
            *SPAN_KEY,
            batch_bits.bitwiseOR(seen_bits).alias("seen"),
            batch_bits.bitwiseAND(F.bitwise_not(seen_bits)).alias("fresh")
        )
        changed_spans = self._spans.upsert(spans.filter("fresh != 0"), batch_id).select(
            *SPAN_KEY, "fresh"
        )
        # Duplicates are dropped map-side before the shuffle, so a heavily retried line does not cause skew.
        deduped_df = null_safe_join(
            lines.dropDuplicates(["book_id", "line_no"]),
            changed_spans,
            SPAN_KEY,
            "inner",
        )
        return deduped_df.filter(F.col("fresh").bitwiseAND(line_bitmask()) != 0).select(
            batch_df.columns
        )


def line_span_id() -> Column:
    """Return the ID of the span that contains a line."""
    return F.shiftright("line_no", SPAN_BITS).alias("span")


def line_bitmask() -> Column:
    """Return the bitmask for a line's position within its span."""
    bit_offset = F.zeroifnull(F.pmod("line_no", F.lit(SPAN_LINES)).cast("int"))
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
