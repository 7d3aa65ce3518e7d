"""Document tokenization using a tokenizer file from the ``tokenizers`` library.

The library encodes about 1 MB/s and spends most of that time on repeated words. To avoid this, texts are split into
pieces at boundaries no token can span, and each worker encodes only the pieces missing from its cache. The ids are
identical to those from encoding the full text. Texts are not split unless the tokenizer is known to support it.
"""

import json
import os
import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfmine.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_list_offsets,
    splitmix64,
    iter_text_blocks,
)

CACHE_BITS = 21
IDS_PER_SLOT = 8
# Cap the partition count so that a table with a few rows per partition can always be broadcast.
MAX_PARTITIONS = 1 << 16

# Keep Arrow batches small, since each worker already holds the vocabulary and the piece cache in memory.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# Spark settings that determine how many range partitions a sort produces.
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

# Pre-tokenizer pattern for word-level BPE: contractions, letter runs, single digits and runs of other symbols.
WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Pipeline steps that give the same result on a full text as on its pieces. Only the relevant settings are listed.
_SAFE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SAFE_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_MAPPING = {"type": "ByteLevel", "add_prefix_space": False}

_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PLAIN_CHARS = [" ", *filter(str.isalpha, map(chr, range(256)))]
_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_WORD_END = np.isin(np.arange(256), list(b' \t\r\n.,;:!?")-#*$%&|'))
# The second UTF-8 byte of the letters from U+00C0 to U+00FF, whose first byte is 0xC3.
_ACCENTED_LETTER = np.array(
    [0x80 <= byte < 0xC0 and chr(byte + 0x40).isalpha() for byte in range(256)]
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise FileNotFoundError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR."
        )
    return str(Path(directory, name))


class TextEncoder:
    """Tokenizer for use in Spark tasks. The tokenizer file is read once on the driver and broadcast.

    With ``special_as_text``, special token strings are encoded as ordinary text, so documents cannot inject them.
    """

    def __init__(
        self, spark: SparkSession, path: str, eos_id: int, special_as_text: bool = False
    ):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )
        self._end_id = eos_id
        self._special_as_text = special_as_text

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield ``(batch, ids, offsets)`` per block of rows. The EOS id is appended to every ``text``, even null."""
        # Workers reuse the broadcast value across tasks, so storing the encoder in it preserves the piece cache.
        worker_state = self._shared.value
        if "pieces" not in worker_state:
            worker_state["pieces"] = PieceEncoder(
                worker_state["definition"], self._special_as_text
            )
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                ids, offsets = worker_state["pieces"].encode(batch["text"][block])
                yield batch[block], np.insert(
                    ids, offsets[1:], self._end_id
                ), offsets + np.arange(len(offsets))


class PieceEncoder:
    """Encodes texts piecewise, caching the ids of short pieces in a hash table of ``2 ** memory_bits`` slots."""

    def __init__(
        self,
        definition: str,
        special_as_text: bool = False,
        memory_bits: int = CACHE_BITS,
    ):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = supports_piecewise_encoding(json.loads(definition))
        self._as_the_model_sees = {
            ord(char): self._prepared(char) for char in _PLAIN_CHARS if self._may_cut
        }
        self._no_id = max(self._tokenizer.get_vocab().values()) + 1
        self._slot_shift = 64 - memory_bits
        self._pieces = np.zeros((1 << memory_bits, 2), np.uint64)
        self._ids = np.zeros(
            (1 << memory_bits, IDS_PER_SLOT), np.min_scalar_type(self._no_id)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and the offsets that delimit each text."""
        texts = texts.fill_null("").cast(pa.large_string())
        if self._may_cut:
            # A split could land inside a special token, so the rare texts that contain one are not split.
            skip_split = np.zeros(len(texts), bool)
            for token in self._tokenizer.get_added_tokens_decoder().values():
                skip_split |= pc.match_substring_regex(
                    texts, re.escape(token.content)
                ).to_numpy(zero_copy_only=False)
            pieces, offsets = _split_after_words(texts, skip_split)
            dict_encoded = pc.dictionary_encode(pieces)
            ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        else:
            ids = self._encode_each(texts)
            offsets = np.arange(len(texts) + 1)
        return ids.flatten().to_numpy(), get_list_offsets(ids)[offsets]

    def _look_up(self, unique_pieces: pa.Array) -> pa.ListArray:
        keys = _first_16_bytes(unique_pieces)
        is_short = pc.binary_length(unique_pieces).to_numpy() <= 16
        slot = (
            splitmix64(splitmix64(keys[:, 0]) + keys[:, 1]) >> self._slot_shift
        ).view(np.int64)
        hit = is_short & (self._pieces.take(slot, axis=0) == keys).all(axis=1)
        padded_ids = self._ids.take(slot[hit], axis=0).astype(np.int32)
        is_token = padded_ids != self._no_id
        cached = to_list_array(
            lengths_to_offsets(is_token.sum(axis=1)), padded_ids[is_token]
        )
        encoded = self._encode_each(unique_pieces.filter(~hit))

        misses = np.flatnonzero(~hit)
        lengths = np.diff(get_list_offsets(encoded))
        cacheable = np.flatnonzero(is_short[misses] & (lengths <= IDS_PER_SLOT))
        slots, first_idx = np.unique(slot[misses[cacheable]], return_index=True)
        to_cache = cacheable[first_idx]
        entries = np.full((len(slots), IDS_PER_SLOT), self._no_id, self._ids.dtype)
        entries[np.arange(IDS_PER_SLOT) < lengths[to_cache, None]] = encoded.take(
            to_cache
        ).flatten()
        self._pieces[slots], self._ids[slots] = keys[misses[to_cache]], entries
        return pa.concat_arrays([cached, encoded]).take(
            np.where(hit, hit.cumsum(), len(cached) + (~hit).cumsum()) - 1
        )

    def _encode_each(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece. Plain words are mapped per character and passed directly to the model (4x faster)."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._as_the_model_sees
        plain_mask = pc.and_(
            pc.match_substring_regex(pieces, _PLAIN_WORD), self._may_cut
        )
        ids, offsets = [], [0]
        for piece, is_plain in zip(
            pieces.to_numpy(zero_copy_only=False),
            plain_mask.to_numpy(zero_copy_only=False),
        ):
            if is_plain:
                ids += [token.id for token in tokenize(piece.translate(char_map))]
            else:
                ids += self._tokenizer.encode(piece, add_special_tokens=False).ids
            offsets.append(len(ids))
        return to_list_array(np.array(offsets), np.array(ids, np.int32))

    def _prepared(self, text: str) -> str:
        if self._tokenizer.normalizer is not None:
            text = self._tokenizer.normalizer.normalize_str(text)
        return "".join(
            part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )


def supports_piecewise_encoding(definition: dict) -> bool:
    """Return whether tokens always end where whitespace begins, and between a letter and punctuation."""
    normalizers = _get_pipeline_steps(definition.get("normalizer"), "normalizers")
    splitter, *remaining_steps = _get_pipeline_steps(
        definition.get("pre_tokenizer"), "pretokenizers"
    ) or [{}]
    return (
        all(_matches_known_config(step, _SAFE_NORMALIZERS) for step in normalizers)
        and _matches_known_config(splitter, _SAFE_PRE_TOKENIZERS)
        and all(
            _matches_known_config(step, [_BYTE_MAPPING]) for step in remaining_steps
        )
        and all(token["special"] for token in definition.get("added_tokens", []))
        and not definition["model"].get("dropout")
    )


def partition_documents(
    docs: DataFrame, extra_cols: Sequence[Column] = (), ordered: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``extra_cols`` and partition id ``part``, in at most `MAX_PARTITIONS` partitions.

    If ``ordered``, rows are range-partitioned and sorted by ``doc_id``, nulls last. A hash of the text breaks ties and
    lets rows with the same id spread across partitions if needed. Otherwise there is no shuffle.
    """
    selected = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    if not ordered:
        partitioned = selected.coalesce(MAX_PARTITIONS)
    elif any(
        int(docs.sparkSession.conf.get(name, None) or 0) > MAX_PARTITIONS
        for name in _PARTITION_SETTINGS
    ):
        partitioned = selected.repartitionByRange(
            MAX_PARTITIONS, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    else:
        partitioned = selected.orderBy(*sort_keys)
    return partitioned.withColumn("part", F.spark_partition_id())


def ids_checksum(ids: Column | str) -> Column:
    """Return the CRC-32 of a list of token ids, serialized as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        values = lists.flatten().to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(values[start:end])
                for start, end in pairwise(get_list_offsets(lists))
            ],
            pa.int64(),
        )

    return checksum(ids)


def _split_after_words(
    texts: pa.LargeStringArray, skip_split: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word ends. Return the pieces as a zero-copy view, and the offsets that delimit each text."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    ends = np.flatnonzero(_WORD_END[data[2:]]) + 2
    prev_byte = data[ends - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    after_letter = _ASCII_LETTER[prev_byte] | (
        _ACCENTED_LETTER[prev_byte] & (data[ends - 2] == 0xC3)
    )
    is_boundary[ends] = after_letter | (
        (data[ends] <= ord(" ")) & (ord("!") <= prev_byte) & (prev_byte <= ord("~"))
    )
    for i in np.flatnonzero(skip_split):
        is_boundary[offsets[i] - offsets[0] : offsets[i + 1] - offsets[0]] = False
    is_boundary[offsets - offsets[0]] = True
    boundaries = np.flatnonzero(is_boundary) + offsets[0]
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return pieces, np.searchsorted(boundaries, offsets)


def _first_16_bytes(pieces: pa.Array) -> np.ndarray:
    """Pack the first 16 bytes of each piece into two uint64s, padding with 0xFF, which never occurs in UTF-8."""
    padded = pc.binary_join_element_wise(pieces.cast(pa.binary()), b"\xff" * 16, b"")
    fixed_width = pc.binary_slice(padded, 0, 16).cast(pa.binary(16))
    return np.frombuffer(fixed_width.buffers()[1], np.uint64, 2 * len(pieces)).reshape(
        -1, 2
    )


def _get_pipeline_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return [] if step is None else step.get(sequence_key, [step])


def _matches_known_config(step: dict, known_configs: Sequence[dict]) -> bool:
    return any(
        all(step.get(name) == value for name, value in config.items())
        for config in known_configs
    )
