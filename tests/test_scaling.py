"""Scalability tests: hot keys are salted and query plans have the expected shape."""

import io
import random
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from shelfmine import workspace
from shelfmine.cli import get_standalone_commands
from shelfmine.operators.chapters import segment_chapters
from shelfmine.operators.ranking import with_global_row_number
from shelfmine.sources.library import SCHEMAS, Library
from shelfmine.streaming.lines import _deduplicate_stream

TEN_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "10"}


def explain_plan(df, mode="formatted"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def collect_command_plans(spark, name, data_dir):
    """Return the concatenated query plans of a command's intermediate checkpoints and final result."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_and_checkpoint(df):
        plans.append(explain_plan(df))
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", record_and_checkpoint)
        result = get_standalone_commands()[name](spark, data_dir)
    return "".join([*plans, explain_plan(result)])


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_global_row_number_handles_empty_input(spark):
    assert with_global_row_number(spark.range(0), ["id"], "place").collect() == []


def test_book_id_filter_is_pushed_down(spark, sample_dir):
    plan = explain_plan(
        segment_chapters(Library(spark, sample_dir, book_ids=[77, 104]).downloads())
    )
    assert plan.count("In(book_id, [104,77])") == plan.count("ReadSchema") > 0
    assert "fetched_at" not in plan


def test_search_predicate_is_pushed_down(spark, sample_dir):
    assert "StringContains(text,love)" in explain_plan(
        get_standalone_commands()["quote_search"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "word_tokens",
        "stemmed_tokens",
        "chapter_word_counts",
        "novel_chapter_word_counts",
        "name_stop_candidates",
        "line_ngrams",
        "trigram_counts",
        "cross_line_bigram_counts",
        "keyword_companion_words",
        "negated_sentiment_words",
        "author_emotion_profile",
        "cleaned_web_pages",
        "approx_vocabulary_sizes",
    ],
)
def test_text_is_tokenized_once_in_the_jvm(spark, sample_dir, name):
    plan = collect_command_plans(spark, name, sample_dir)
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_line_stream_is_deduplicated_in_the_jvm(spark, tmp_path):
    stream_df = spark.readStream.schema(SCHEMAS["book_lines"]).parquet(str(tmp_path))
    plan = explain_plan(_deduplicate_stream(stream_df), "simple")
    assert not re.search("Python|Arrow|Pandas", plan)
    assert [
        "salt" in keys for keys in re.findall(r"Exchange hashpartitioning\((.*)", plan)
    ] == [False, True]


@pytest.mark.parametrize(
    "name",
    ["top_topic_terms", "term_relevance", "term_saliency", "keyword_companion_words"],
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    for plan in collect_command_plans(spark, name, sample_dir).split(
        "== Physical Plan =="
    )[1:]:
        assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.new_scratch_path(spark).startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(spark)
