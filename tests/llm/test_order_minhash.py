"""Test Order MinHash fingerprints against a pure-Python reference, and how edits affect their similarity."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmine.llm import order_minhash, queries
from shelfmine.llm.order_minhash import SketchConfig, add_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    random_text,
    add_conflicting_columns,
)
from tests.support import make_df, sort_rows, collect_rows, fetch_sql_rows
from tests.test_scaling import explain_plan

UINT64_MODULUS = 2**64
HASH_BASE = 0x9E3779B97F4A7C15


def mix_hash(value):
    value = (value + HASH_BASE) % UINT64_MODULUS
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % UINT64_MODULUS
    value = (value ^ value >> 27) * 0x94D049BB133111EB % UINT64_MODULUS
    return value ^ value >> 31


def reference_fingerprint(text, config=SketchConfig()):
    occurrences, kmer_hashes = Counter(), []
    for start in range(len(text or "")):
        kmer = text[start : start + config.kmer_chars]
        value = sum(
            (ord(char) + 1) * HASH_BASE ** (config.kmer_chars - pos)
            for pos, char in enumerate(kmer, start=1)
        )
        kmer_hashes.append(mix_hash(mix_hash(value) + occurrences[kmer]))
        occurrences[kmer] += 1
    fingerprint = b""
    for hash_index in range(config.n_tuples):
        multiplier, value = mix_hash(hash_index) >> 32 | 1, 0
        ranked = sorted(
            range(len(kmer_hashes)),
            key=lambda pos: (kmer_hashes[pos] >> 32 | 1) * multiplier % 2**32,
        )
        selected = [kmer_hashes[pos] for pos in sorted(ranked[: config.tuple_size])]
        for kmer in selected + [0] * (config.tuple_size - len(selected)):
            value = mix_hash(value ^ kmer)
        fingerprint += (value >> 32).to_bytes(4)
    return fingerprint


def reference_similarity(left, right):
    return float(np.mean(np.frombuffer(left, "u4") == np.frombuffer(right, "u4")))


def compute_similarities(spark, pairs, config):
    pairs_df = make_df(
        spark,
        "id int, text string, other_text string",
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
    )
    return [
        similarity
        for _, similarity in collect_rows(
            add_fingerprints(pairs_df, ["other"], config), "id", "near_other"
        )
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab\x00\U0001f600", max_size=20), min_size=1, max_size=5),
    st.integers(1, 4),
    st.integers(1, 3),
)
def test_signatures_match_reference(texts, kmer_chars, tuple_size):
    config = SketchConfig(kmer_chars, tuple_size, n_tuples=5)
    signatures = order_minhash._compute_signatures(pa.array(texts), config)
    assert [row.tobytes() for row in signatures] == [
        reference_fingerprint(text, config) for text in texts
    ]


def test_edge_case_documents_match_reference_and_preserve_columns(spark):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_DOCS), "fingerprint", "near_old", "old_text"
    )
    result = add_fingerprints(docs, ["old"])
    assert result.columns == [
        *docs.columns,
        "old_fingerprint",
    ] and "Exchange" not in explain_plan(result)
    reference_rows = [(*doc, reference_fingerprint(doc[1])) for doc in EDGE_CASE_DOCS]
    old_fingerprint = reference_fingerprint("mine")
    expected = sort_rows(
        (*row, old_fingerprint, reference_similarity(row[2], old_fingerprint))
        for row in reference_rows
    )
    assert (
        collect_rows(
            result, "doc_id", "text", "fingerprint", "old_fingerprint", "near_old"
        )
        == expected
    )


def test_similarity_decreases_as_edit_rate_increases(spark):
    text, rng = random_text(1, 2000), random.Random(1)
    edited = [
        "".join("#" if rng.random() < edit_rate else char for char in text)
        for edit_rate in (0, 0.005, 0.02, 0.06)
    ]
    similarities = compute_similarities(
        spark,
        [(text, other) for other in [*edited, random_text(2, 2000)]],
        SketchConfig(n_tuples=512),
    )
    assert (
        similarities[0] == 1
        and similarities[-1] < 0.01
        and all(np.diff(similarities) < -0.1)
    )


def test_similarity_depends_on_order_and_repetition(spark):
    parts = [random_text(seed, 300) for seed in range(10)]
    pairs = [(" ".join(parts), " ".join(reversed(parts))), ("ab" * 2000, "ab" * 1000)]
    # Tuples of one k-mer carry no order, so the similarity is the weighted Jaccard index.
    assert compute_similarities(
        spark, pairs, SketchConfig(tuple_size=1, n_tuples=1024)
    ) == pytest.approx([1, 0.5], abs=0.05)
    # Two k-mers keep their relative order only if they come from the same part.
    assert compute_similarities(
        spark, pairs, SketchConfig(n_tuples=1024)
    ) == pytest.approx([0.1, 0.25], abs=0.05)


def test_long_texts_are_not_truncated(spark):
    prefix = random_text(1, 100_000)
    pair = (
        f"{prefix} {random_text(2, 100_000)}",
        f"{prefix} {random_text(3, 100_000)}",
    )
    assert compute_similarities(
        spark, [pair], SketchConfig(kmer_chars=24, n_tuples=256)
    ) == pytest.approx([1 / 9], abs=0.06)


def test_empty_input_and_invalid_config(spark):
    assert add_fingerprints(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least one tuple"):
        SketchConfig(tuple_size=0)


def test_duplicate_sample_documents_have_identical_fingerprints(spark, sample_dir):
    fingerprints = dict(queries.document_fingerprints(spark, sample_dir).collect())
    text_groups = fetch_sql_rows(
        sample_dir, "SELECT list(doc_id), text FROM documents GROUP BY text"
    )
    assert all(
        len({fingerprints[doc_id] for doc_id in doc_ids}) == 1
        for doc_ids, _ in text_groups
    )
    assert all(
        fingerprints[doc_ids[0]] == reference_fingerprint(text).hex()
        for doc_ids, text in text_groups
        if len(text) < 1000
    )
