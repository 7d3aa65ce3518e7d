"""Tests for shuffle behaviour, shuffle file cleanup and output size."""

import re
import time
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shelfmine import corpora
from shelfmine.jobs.single_method import phrase_study_run
from shelfmine.operators import skew
from shelfmine.operators.lines import join_book_metadata
from shelfmine.session import preferring
from shelfmine.sources.library import Library
from shelfmine.sources.results import get_latest_run, new_run
from shelfmine.sources.search_index import SearchIndex
from tests.support import make_df, collect_rows
from tests.test_scaling import explain_plan


@contextmanager
def leaving_no_shuffle_files(spark):
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = get_shuffle_files()
    yield
    deadline = time.monotonic() + 10
    while get_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not get_shuffle_files() - existing_files


def test_chapter_term_counts_leave_no_shuffle_files(spark, odd_dir):
    with leaving_no_shuffle_files(spark):
        counts_df = corpora.count_terms_by_chapter(Library(spark, odd_dir))
    assert counts_df.count() > 0


def test_writing_result_table_leaves_no_shuffle_files(spark, odd_dir, tmp_path):
    bigrams_df = corpora.phrases(Library(spark, odd_dir), 2, ["book_id"])
    with leaving_no_shuffle_files(spark), new_run(spark, tmp_path) as results:
        written_df = results.write("bigram_counts", bigrams_df)
    assert written_df.count() == bigrams_df.count() > 0


def test_index_posting_lists_use_under_one_byte_per_entry(spark, tmp_path):
    text_expr = "concat('the sea and the sky on day ', pmod(hash(id), 50)) AS text"
    SearchIndex(spark, str(tmp_path)).add(
        spark.range(20_000).selectExpr("id % 3 AS book_id", "id AS line_no", text_expr)
    )
    run = get_latest_run(spark, tmp_path)
    postings_bytes = sum(
        file.stat().st_size for file in Path(run.path("postings")).glob("*.parquet")
    )
    assert postings_bytes < 0.2 * run.read("postings").groupBy().sum("n").first()[0]


def test_term_count_partitions_scale_with_input_size(spark, odd_dir, monkeypatch):
    library = Library(spark, odd_dir)
    baseline_df = corpora.count_cleaned_terms(library, corpora.chapters(library))
    monkeypatch.setattr(
        skew,
        "FILE_BYTES_PER_PORTION",
        Path(odd_dir, "book_lines.parquet").stat().st_size // 20,
    )
    counts_df = corpora.count_cleaned_terms(library, corpora.chapters(library))
    assert counts_df.rdd.getNumPartitions() >= 20 and collect_rows(
        counts_df
    ) == collect_rows(baseline_df)


def test_phrase_study_tokenises_once_and_sorts_materialised_weights(
    spark, odd_dir, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(explain_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    phrase_study_run(spark, odd_dir)
    assert sum("regexp_extract_all" in plan for plan in plans) == 1
    assert ["Join" in plan for plan in plans if "rangepartitioning" in plan] == [False]


@pytest.mark.parametrize("chosen", [None, "gzip"])
def test_results_use_zstd_unless_session_sets_codec(spark, tmp_path, chosen):
    settings = {"spark.sql.parquet.compression.codec": chosen} if chosen else {}
    with preferring(spark, settings), new_run(spark, tmp_path) as results:
        written_df = results.write("numbers", spark.range(100).coalesce(1))
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("*.parquet")
    }
    assert codecs == {(chosen or "zstd").upper()} and written_df.count() == 100


def test_join_book_metadata_keeps_each_line_block_in_one_partition(spark):
    lines = [
        (book_id, line_no, f"line {line_no}")
        for book_id in (1, 2)
        for line_no in range(40)
    ]
    edge_cases = [
        (1, None, "a"),
        (1, None, None),
        (None, 3, "b"),
        (None, None, None),
        (1, 0, "another text"),
    ]
    lines_df = make_df(
        spark, "book_id long, line_no int, text string", (lines + edge_cases) * 2
    )
    books_df = make_df(spark, "book_id long, title string", [(1, "One")])
    with preferring(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = (
            join_book_metadata(lines_df, books_df, "left")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    expected = [(*line, "One" if line[0] == 1 else None) for line in lines + edge_cases]
    assert sorted((row[:-1] for row in rows), key=repr) == sorted(expected, key=repr)
    assert (
        len(
            {
                (row.book_id, row.task)
                for row in rows
                if None not in (row.book_id, row.line_no)
            }
        )
        == 2
    )
