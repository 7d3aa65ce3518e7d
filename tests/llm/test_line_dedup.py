"""Test chunk boundaries and chunk deduplication against a pure-Python reference implementation."""

import random
import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfmine.llm import queries
from shelfmine.llm.line_dedup import (
    ChunkingConfig,
    chunk_lines,
    remove_duplicate_chunks,
)
from tests.llm.corpus import (
    documents,
    random_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import sort_rows, collect_rows, fetch_sql_rows
from tests.test_scaling import explain_plan


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_chunks(text, config):
    lines, radius = text.split("\n"), config.radius
    line_hashes = [xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = [0] * len(lines)
    for i in range(len(lines)):
        for lag in range(min(config.window, i + 1)):
            rolling_hashes[i] ^= to_signed_int64(
                line_hashes[i - lag] << lag | line_hashes[i - lag] >> 64 - lag
            )
    boundaries = [
        i + 1
        for i in range(radius, len(lines) - radius - 1)
        if min(rolling_hashes[i - radius : i])
        > rolling_hashes[i]
        <= min(rolling_hashes[i + 1 : i + radius + 1])
    ]
    return [lines[start:end] for start, end in pairwise([0, *boundaries, len(lines)])]


def reference_deduplicate(rows, config=ChunkingConfig()):
    seen, results = set(), {}
    distinct_docs = {row for row in rows if row[1] is not None}
    for doc_id, text in sorted(
        distinct_docs,
        key=lambda row: (
            row[0] is None,
            row[0] or 0,
            to_signed_int64(xxh64_intdigest(row[1].encode(), 42)),
        ),
    ):
        retained_lines = []
        for lines in reference_chunks(text, config):
            chunk = "\n".join(lines)
            removable = (
                len(chunk.encode()) >= config.min_bytes
                and sum(bool(split_words(line)) for line in lines) >= 2
            )
            if chunk not in seen or not removable:
                retained_lines += lines
            seen.add(chunk)
        n_lines = text.count("\n") + 1
        deduped_text = "\n".join(retained_lines)
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            n_lines,
            n_lines - len(retained_lines),
            len(text) - len(deduped_text),
        )
    return sort_rows(results.get(row, (row[0], None, 0, 0, 0)) for row in rows)


def lines(first_seed, count):
    return [random_text(seed, 8) for seed in range(first_seed, first_seed + count)]


PASSAGE = lines(1000, 40)


def test_removes_shifted_duplicate_passage_and_preserves_other_lines(spark):
    first_text = "\n".join(lines(0, 5) + PASSAGE)
    second_text = "\n".join(lines(10, 8) + PASSAGE + lines(20, 4))
    docs = add_conflicting_columns(
        documents(
            spark, [(1, first_text), (2, second_text), (3, first_text), (4, PASSAGE[7])]
        ),
        "lines",
        "spans",
        "n_lines",
    )
    deduped_df = remove_duplicate_chunks(docs)
    assert deduped_df.columns == [*docs.columns, "n_removed_lines", "n_removed_chars"]
    original, shifted, duplicate, single_line = deduped_df.orderBy("doc_id").collect()
    assert (
        original.text,
        duplicate.text,
        single_line.text,
        shifted.lines,
        shifted.n_lines,
    ) == (first_text, "", PASSAGE[7], "mine", 52)
    assert [line for line in shifted.text.split("\n") if line not in PASSAGE] == lines(
        10, 8
    ) + lines(20, 4)
    assert shifted.n_removed_lines >= 30


def test_removes_short_duplicate_chunks(spark):
    deduped_df = remove_duplicate_chunks(
        documents(spark, [(1, "a\nb"), (2, "a\nb"), (3, "a\n"), (4, "a\n")])
    )
    assert collect_rows(deduped_df, "doc_id", "text") == [
        (1, "a\nb"),
        (2, ""),
        (3, "a\n"),
        (4, "a\n"),
    ]


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda column: F.hash(column).cast("long") * 0)
    texts = ["\n".join(lines(seed, 3)) for seed in (0, 10, 0)]
    deduped_df = remove_duplicate_chunks(documents(spark, enumerate(texts)))
    assert collect_rows(deduped_df, "doc_id", "n_removed_lines") == [
        (0, 0),
        (1, 0),
        (2, 3),
    ]


def test_document_with_many_lines_matches_reference(spark):
    rows = [(1, "\n".join(f"line number {n % 70_000}" for n in range(100_000)))]
    assert collect_rows(
        remove_duplicate_chunks(documents(spark, rows))
    ) == reference_deduplicate(rows)
    assert chunk_lines(documents(spark, rows)).agg(
        F.min("n_lines"), F.round(F.avg("n_lines"))
    ).first() == (2, 3)


def test_empty_input(spark):
    assert remove_duplicate_chunks(documents(spark, [])).collect() == []


def test_sample_documents_match_reference_without_python_udfs(spark, sample_dir):
    result = queries.deduplicated_lines(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian", explain_plan(result))
    assert collect_rows(result) == reference_deduplicate(
        fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    )
