"""Test repetition metrics against a pure-Python reference implementation."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmine.llm import queries, queries_sql
from shelfmine.llm.quality import (
    QualityRules,
    drop_low_quality,
    measure_quality,
    measure_texts,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    random_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_schema_and_rows,
    collect_rows,
)
from tests.test_scaling import explain_plan


def reference_metrics(text, rules):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [
        line for index, line in enumerate(lines) if line in lines[:index]
    ]

    def ngrams(n):
        return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]

    def ngram_coverage(n):
        first_seen = {}
        repeat_starts = [
            start
            for start, ngram in enumerate(ngrams(n))
            if first_seen.setdefault(ngram, start) < start
        ]
        covered = {start + offset for start in repeat_starts for offset in range(n)}
        return sum(len(words[pos]) for pos in covered) / max(len("".join(words)), 1)

    trigram_counts = Counter(ngrams(3))
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(ngrams(3))
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    line_coverage = len("".join(duplicate_lines)) / max(len("".join(lines)), 1)
    base_failed = len(
        words
    ) < rules.min_words or 100 * n_repeat_words > rules.max_repeat_word_percent * len(
        words
    )
    within_limits = line_coverage <= rules.max_line_coverage and all(
        ngram_coverage(n) <= limit for n, limit in rules.max_ngram_coverage.items()
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(duplicate_lines),
        n_repeat_words,
    )
    return (
        *counts,
        base_failed,
        within_limits and not base_failed,
        line_coverage,
        *map(ngram_coverage, rules.max_ngram_coverage),
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.lists(
            st.sampled_from(["a ", "a ", "bé ", "#\n", "\n", " ", "\r", "\xa0"])
        ).map("".join),
        min_size=1,
    )
)
def test_metrics_match_reference(texts):
    rules = QualityRules(min_words=3, max_ngram_coverage={1: 0.9, 2: 0.5, 5: 0.1})
    metrics = measure_texts(pa.array(texts, pa.string()), rules).to_pylist()
    assert [tuple(row.values()) for row in metrics] == [
        reference_metrics(text, rules) for text in texts
    ]


def test_edge_case_documents_match_reference_without_shuffle(spark):
    metrics_df = measure_quality(
        add_conflicting_columns(documents(spark, EDGE_CASE_DOCS), "measures")
    )
    assert_same_rows(
        collect_rows(metrics_df),
        [
            (*doc, *["mine"] * 4, *reference_metrics(doc[1], QualityRules()))
            for doc in EDGE_CASE_DOCS
        ],
    )
    assert "Exchange" not in explain_plan(metrics_df)


def test_flags_and_drops_low_quality_documents(spark):
    repeated_passage = random_text(1, 25)
    texts = {
        "clean": random_text(2, 50),
        "short": random_text(2, 49),
        "passage twice": f"{repeated_passage} {random_text(3, 100)} {repeated_passage}",
        "line thrice": "\n".join([random_text(4, 60), *["y" * 100] * 3]),
        "phrase twice": f"{random_text(5, 6)} {random_text(6, 200)} {random_text(5, 6)}",
    }
    docs = add_conflicting_columns(
        documents(spark, list(enumerate(texts.values()))), "KEPT"
    )
    flags = collect_rows(measure_quality(docs), "doc_id", "base_failed", "kept")
    assert flags == [
        (0, False, True),
        (1, True, False),
        (2, False, False),
        (3, False, False),
        (4, False, True),
    ]
    assert collect_rows(drop_low_quality(docs)) == collect_rows(
        docs.filter("doc_id IN (0, 4)")
    )


@pytest.mark.parametrize("limit, kept", [(0.25, True), (0.2499, False)])
def test_coverage_limit_is_inclusive(limit, kept):
    rules = QualityRules(min_words=1, max_ngram_coverage={1: limit})
    assert measure_texts(pa.array(["a b c a"]), rules)[0]["kept"].as_py() == kept


def test_empty_input(spark):
    assert measure_quality(documents(spark, [])).collect() == []


def test_sample_documents_match_sql(spark, sample_dir):
    result = queries.repetition_quality(spark, sample_dir)
    assert_matches_sql(
        collect_schema_and_rows(result.select(result.columns[:7])),
        sample_dir,
        queries_sql.REPETITION_COUNTS,
    )
