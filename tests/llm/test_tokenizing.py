"""Test tokenization, the token store and sequence packing against the tokenizer run on whole texts."""

import json
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfmine.llm import queries
from shelfmine.llm.packing import decompose_into_buckets, pack_documents
from shelfmine.llm.queries import END_ID, PACKING_TOKENIZER, STORE_TOKENIZER
from shelfmine.llm.token_store import StorageLayout, TokenStore, write_token_store
from shelfmine.llm.tokenizing import (
    PieceEncoder,
    supports_piecewise_encoding,
    partition_documents,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    sort_by_id,
    random_text,
    add_conflicting_columns,
)
from tests.support import collect_rows, fetch_sql_rows
from tests.test_scaling import explain_plan

FRAGMENTS = [
    *" \t\r\n.,'\"-#)?aAsStZ19é×÷ßÿΣİ風\x85\xa0 ̸́<>|",
    "'re",
    "'ll",
    "<|endoftext|>",
    "word",
]


@cache
def definition(name):
    return Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")


@cache
def plain_tokenizer(text_of_file, special_as_text=False):
    tokenizer = Tokenizer.from_str(text_of_file)
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer


@cache
def forgetful_encoder(name):
    return PieceEncoder(definition(name), memory_bits=5)


def reference_token_ids(name, text):
    return [
        *plain_tokenizer(definition(name))
        .encode(text or "", add_special_tokens=False)
        .ids,
        END_ID,
    ]


def checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.mark.parametrize("name", [STORE_TOKENIZER, PACKING_TOKENIZER])
@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=2,
    )
)
def test_piecewise_encoding_matches_whole_text_encoding(name, texts):
    ids, offsets = forgetful_encoder(name).encode(pa.array(texts, pa.string())[1:])
    assert [[*token_ids, END_ID] for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(name, text) for text in texts[1:]
    ]


@pytest.mark.parametrize("special_as_text", [False, True])
def test_encodes_special_tokens_in_text(special_as_text):
    text = "the end.<|endoftext|> Next one"
    tokenizer = plain_tokenizer(definition(STORE_TOKENIZER), special_as_text)
    ids, _ = PieceEncoder(definition(STORE_TOKENIZER), special_as_text).encode(
        pa.array([text])
    )
    assert ids.tolist() == tokenizer.encode(text).ids
    assert (tokenizer.token_to_id("<|endoftext|>") in ids) != special_as_text


def test_unsupported_config_falls_back_to_whole_text_encoding():
    config = json.loads(definition(STORE_TOKENIZER))
    assert supports_piecewise_encoding(config) and supports_piecewise_encoding(
        json.loads(definition(PACKING_TOKENIZER))
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert not supports_piecewise_encoding(config)
    ids, _ = PieceEncoder(json.dumps(config)).encode(pa.array(["one,two"]))
    assert ids.tolist() == plain_tokenizer(json.dumps(config)).encode("one,two").ids


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def store(request, spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp(request.param)
    layout = StorageLayout(
        request.param, row_group_bytes=4096, page_bytes=512, page_rows=4
    )
    docs = add_conflicting_columns(
        documents(spark, STORED_DOCS), "start", "ids", "part"
    ).repartition(4)
    write_token_store(
        docs,
        resolve_tokenizer_path(STORE_TOKENIZER),
        END_ID,
        store_dir,
        ["start"],
        layout,
    )
    return request.param, TokenStore.open(spark, store_dir)


STORED_DOCS = EDGE_CASE_DOCS + [
    (doc_id, random_text(doc_id, 150)) for doc_id in range(100, 300)
]


def test_store_round_trip(store):
    stored_rows = store[1].documents().orderBy("start").collect()
    assert Counter((row.doc_id, tuple(row.ids)) for row in stored_rows) == Counter(
        (doc_id, tuple(reference_token_ids(STORE_TOKENIZER, text)))
        for doc_id, text in STORED_DOCS
    )
    assert [row.doc_id for row in stored_rows] == [
        doc_id for doc_id, _ in sort_by_id(STORED_DOCS)
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        [len(row.ids) for row in stored_rows]
    ).tolist()
    assert {row.metadata.start for row in stored_rows} == {"mine"}


def test_parquet_files_use_configured_layout(store):
    encoding, token_store = store
    files = [
        pq.read_metadata(file)
        for file in Path(token_store.tables.path("documents")).glob("*.parquet")
    ]
    row_groups = [
        file.row_group(index) for file in files for index in range(file.num_row_groups)
    ]
    assert len(row_groups) > 3 * len(files)
    for group in row_groups:
        columns = {
            column.path_in_schema: column
            for column in map(group.column, range(group.num_columns))
        }
        assert "DELTA_BINARY_PACKED" in columns["part_start"].encodings
        assert (
            columns["part_start"].has_column_index
            and columns["ids.list.element"].has_offset_index
        )
    used_encodings = {
        name
        for group in row_groups
        for name in group.column(group.num_columns - 1).encodings
    }
    assert ("RLE_DICTIONARY" in used_encodings) == (encoding == "dictionary")


def test_reads_use_column_pruning_and_predicate_pushdown(store):
    assert (
        "ids"
        not in explain_plan(store[1].metadata()).split("ReadSchema")[1].splitlines()[0]
    )
    assert "EqualTo(doc_id,120)" in explain_plan(
        store[1].documents().filter("doc_id = 120")
    )
    assert "GreaterThan(part_end,10)" in explain_plan(store[1].tokens(10, 20))


def test_decomposes_lengths_into_powers_of_two():
    doc_indices, buckets = decompose_into_buckets(np.array([1, 8, 8713]), 4096)
    assert list(zip(doc_indices, 4096 >> buckets)) == [
        (0, 1),
        (1, 8),
        (2, 4096),
        (2, 4096),
        (2, 512),
        (2, 8),
        (2, 1),
    ]


@pytest.mark.parametrize("rows", [STORED_DOCS, []])
def test_unordered_packing_avoids_shuffle_and_matches_ordered_packing(spark, rows):
    docs = add_conflicting_columns(documents(spark, rows), "length", "part")
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    assert "Exchange" not in explain_plan(partition_documents(docs, ordered=False))
    ordered_df = pack_documents(docs, tokenizer_path, END_ID, 64).sequences()
    unordered_df = pack_documents(
        docs.repartition(5), tokenizer_path, END_ID, 64, ordered=False
    ).sequences()
    for columns in (
        ["doc_id", "start", "length", "doc_tokens", "ids"],
        ["sequence_id", "length", "slot"],
    ):
        assert collect_rows(unordered_df, *columns) == collect_rows(
            ordered_df, *columns
        )


def test_empty_input(spark):
    empty_store = write_token_store(
        documents(spark, []), resolve_tokenizer_path(STORE_TOKENIZER), END_ID
    )
    assert empty_store.documents().isEmpty() and empty_store.tokens(0, 10).isEmpty()
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), END_ID
        )
        .sequences()
        .isEmpty()
    )


def test_rejects_invalid_settings(spark, monkeypatch):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            documents(spark, []),
            resolve_tokenizer_path(PACKING_TOKENIZER),
            END_ID,
            1000,
        )
    with pytest.raises(ValueError, match="dictionary or delta"):
        StorageLayout("plain").writer_options()
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path(STORE_TOKENIZER)


def test_sample_checksums_match_reference(spark, sample_dir):
    texts = fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    expected, start = [], 0
    for doc_id, text in texts:
        ids = reference_token_ids(STORE_TOKENIZER, text)
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert collect_rows(queries.stored_token_ids(spark, sample_dir)) == expected

    ids_by_doc = {
        doc_id: reference_token_ids(PACKING_TOKENIZER, text) for doc_id, text in texts
    }
    packed_counts = defaultdict(int)
    for doc_id, start, length, crc, doc_tokens, _, offset, _ in collect_rows(
        queries.packed_sequences(spark, sample_dir)
    ):
        assert (start, doc_tokens, offset) == (
            packed_counts[doc_id],
            len(ids_by_doc[doc_id]),
            0,
        ) and 4096 % length == 0
        assert crc == checksum(ids_by_doc[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
