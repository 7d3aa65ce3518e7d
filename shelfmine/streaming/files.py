"""A streaming mirror of the library that holds only the latest version of each book."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmine.operators.files import current_files, validate_files
from shelfmine.sources.library import SCHEMAS
from shelfmine.streaming.runner import StreamSource, StreamJob


def stream_file_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Upsert each book's latest file and version count (``issues``); write invalid files to ``rejected``.

    The only state is a narrow table that identifies each book's latest file, and a batch reads only the buckets that
    contain its books. Stored text is never read, and no text passes through a state store.
    """
    job = StreamJob(spark, input_dir, output_dir, feed)
    versions_table = job.table(
        "issues",
        "book_id bigint, modified_at timestamp, doc_id string, issues bigint",
        ["book_id"],
    )
    files_table = job.table("current_files", SCHEMAS["book_files"], key=["book_id"])
    rejected_table = job.table(
        "rejected", f"{SCHEMAS['book_files']}, reason string", key=["doc_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = validate_files(batch_df)
        rejected_table.upsert(rejected_df, batch_id)
        # Merge with the snapshot from before this batch so that retries are idempotent.
        book_ids = valid_df.select("book_id").distinct()
        existing_df = versions_table.read_buckets(book_ids, before=batch_id).join(
            book_ids, "book_id", "left_semi"
        )
        candidates_df = existing_df.unionByName(
            valid_df.drop("text").withColumn("issues", F.lit(1))
        )
        latest_versions = versions_table.upsert(
            current_files(candidates_df, issues=F.sum("issues")), batch_id
        )
        latest_files = current_files(valid_df).join(
            latest_versions, ["book_id", "modified_at", "doc_id"], "left_semi"
        )
        files_table.upsert(latest_files, batch_id)

    job.apply_updates(job.arrivals("book_files"), process_batch)
    result_df = files_table.read().join(
        versions_table.read().select("book_id", "issues"), "book_id"
    )
    return result_df.select("book_id", "doc_id", "issues", "text")
