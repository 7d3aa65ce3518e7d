"""Test greedy string tiling against the textbook algorithm, and detection of seeded benchmark items."""

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmine.llm import decontamination, queries
from shelfmine.llm.arrays import splitmix64
from shelfmine.llm.decontamination import (
    TilingConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from shelfmine.llm.tiling import greedy_string_tiling
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    random_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import make_df, sort_rows, collect_rows, fetch_sql_rows

# The benchmark items are synthetic.
ITEM_WORDS = random_text(1000, 40).split()
ITEM = " ".join(ITEM_WORDS)
OTHER = random_text(1001, 20)
SHORT_ITEM = "capital of Upper Ruritania"
UNSPACED_ITEM = "山川草木日月星辰，風雨雷電春夏秋冬。東西南北金水火土"
REORDERED_UNSPACED = UNSPACED_ITEM[18:] + UNSPACED_ITEM[9:18] + UNSPACED_ITEM[:9]
BENCHMARK_ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, OTHER),
    (None, random_text(1002, 12)),
    (3, None),
    (4, ""),
    (5, "one"),
    (6, "echo " * 9),
]


def reference_greedy_tiling(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []
    while True:
        best = (0, 0, min_match - 1)
        for item_pos in range(len(item)):
            for doc_pos in (
                pos for pos, word in enumerate(doc) if word == item[item_pos]
            ):
                length = 0
                while item_pos + length < len(item) and doc[
                    doc_pos + length : doc_pos + length + 1
                ] == [item[item_pos + length]]:
                    length += 1
                if length > best[2]:
                    best = (item_pos, doc_pos, length)
        item_pos, doc_pos, length = best
        if length < min_match:
            return tiles
        item[item_pos : item_pos + length], doc[doc_pos : doc_pos + length] = [
            -1
        ] * length, [-2] * length
        tiles.append(best)


def reference_overlaps(docs, items, config):
    def tokenize(text):
        words = split_words(
            regex.sub(r"[\p{Han}\p{Hiragana}\p{Thai}]\pM*", r" \g<0> ", text or "")
        )
        return [
            word
            for word in (
                regex.sub(r"[^\pL\pM\pN]", "", word.casefold()) for word in words
            )
            if word
        ]

    overlaps = []
    for doc_id, text in set(docs):
        for item_id, item in set(items):
            item_length = max(len(tokenize(item)), 1)
            tiles = reference_greedy_tiling(
                tokenize(item), tokenize(text), min(config.min_match, item_length)
            )
            coverage = sum(length for *_, length in tiles) / item_length
            if coverage >= config.min_coverage:
                overlaps.append((doc_id, item_id, coverage, sorted(tiles)))
    return sort_rows(overlaps)


def benchmark(spark, items=BENCHMARK_ITEMS):
    return add_conflicting_columns(
        make_df(spark, "item_id long, text string", items), "doc_id"
    )


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch):
    if request.param == "shuffle":
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", -1)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=25),
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 4),
)
def test_tiling_matches_reference(item, doc, min_match):
    assert greedy_string_tiling(
        splitmix64(np.array(item)), splitmix64(np.array(doc)), min_match
    ) == reference_greedy_tiling(item, doc, min_match)


def test_hash_collisions_do_not_produce_false_tiles():
    # A Thue-Morse sequence and its complement have the same polynomial hash modulo 2^64.
    bits = np.bitwise_count(np.arange(2048)) % 2
    tiles = greedy_string_tiling(splitmix64(bits), splitmix64(1 - bits), 1000)
    assert sorted(tiles) == [(0, 1024, 1024), (1024, 0, 1024)]


CONTAMINATED_TEXTS = {
    100: f"{random_text(1, 30)} {ITEM} {random_text(2, 30)}",
    101: " -- ".join(ITEM_WORDS).title(),
    102: " filler ".join(
        " ".join(ITEM_WORDS[start : start + 8]) for start in (24, 0, 32, 16, 8)
    ),
    103: " ".join(ITEM_WORDS[:20]),
    104: " ".join(ITEM_WORDS[:19]),
    105: " ".join(ITEM_WORDS[:10] * 10),
    106: " ".join(reversed(ITEM_WORDS)),
    107: f"{random_text(3, 20_000)}\n{OTHER}\n{ITEM}",
    108: random_text(1002, 12),
}
DOCS = [
    *EDGE_CASE_DOCS,
    *CONTAMINATED_TEXTS.items(),
    (100, CONTAMINATED_TEXTS[100]),
    (100, random_text(4, 30)),
    (None, ITEM),
]


def test_detects_seeded_items_even_when_reordered(spark, either_join):
    docs = add_conflicting_columns(documents(spark, DOCS), "item_id", "coverage")
    overlaps = collect_rows(find_overlaps(docs, benchmark(spark)))
    assert overlaps == reference_overlaps(DOCS, BENCHMARK_ITEMS, TilingConfig())
    full_matches = [
        (3, 5),
        (10, 6),
        (100, 1),
        (101, 1),
        (102, 1),
        (107, 1),
        (107, 2),
        (108, None),
        (None, 1),
    ]
    assert [row[:3] for row in overlaps] == sort_rows(
        [*((*pair, 1.0) for pair in full_matches), (103, 1, 0.5)]
    )


def test_detects_short_items_and_items_without_spaces(spark, either_join):
    docs = [
        (1, f"{random_text(1, 9)} Capital of Upper-Ruritania? {random_text(2, 9)}"),
        (2, f"What is the {SHORT_ITEM}?"),
    ]
    docs += [
        (3, "Upper Ruritania, capital of"),
        (4, f"序{REORDERED_UNSPACED}終"),
        (5, UNSPACED_ITEM[::-1]),
    ]
    items = [(1, SHORT_ITEM), (2, UNSPACED_ITEM), (3, "?!"), (4, ITEM)]
    overlaps = collect_rows(
        find_overlaps(documents(spark, docs), benchmark(spark, items))
    )
    assert overlaps == reference_overlaps(docs, items, TilingConfig()) and [
        row[:3] for row in overlaps
    ] == [(2, 1, 1), (4, 2, 1)]


def test_shared_template_does_not_cause_join_explosion(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", -1)
    template = random_text(77, 9)
    join_results = []
    original_join = decontamination._shared_seeds
    monkeypatch.setattr(
        decontamination,
        "_shared_seeds",
        lambda *args: join_results.append(original_join(*args)) or join_results[0],
    )
    items = [
        (item_id, f"{template} {random_text(5000 + item_id, 11)}")
        for item_id in range(1000)
    ]
    docs = [(doc_id, f"{template} filler {doc_id}") for doc_id in range(100)]
    docs += [(100, items[7][1]), (101, " ".join(items[8][1].split()[:10]))]
    overlaps = collect_rows(
        find_overlaps(documents(spark, docs), benchmark(spark, items))
    )
    assert overlaps == reference_overlaps(docs[-3:], items, TilingConfig())
    assert {(100, 7, 1.0), (101, 8, 0.5)} <= {
        row[:3] for row in overlaps
    } and join_results[0].count() < 100


def test_overlaps_match_reference_with_small_vocabulary(spark, either_join):
    rng = np.random.default_rng(5)
    docs, items = (
        [(n, " ".join(rng.choice(list("abc"), size))) for n in range(15)]
        for size in (40, 14)
    )
    config = TilingConfig(min_match=3, min_coverage=0.6)
    assert collect_rows(
        find_overlaps(documents(spark, docs), benchmark(spark, items), config)
    ) == reference_overlaps(docs, items, config)


def test_flag_and_drop_evaluate_rows_with_duplicate_ids_independently(spark):
    docs = add_conflicting_columns(documents(spark, DOCS), "contaminated")
    flags = collect_rows(flag_contaminated(docs, benchmark(spark)))
    assert len(flags) == len(DOCS) and (107, True, 1.0, [1, 2]) in flags
    assert [row[1] for row in flags if row[0] == 100] == [False, True, True]
    clean_df = drop_contaminated(docs, benchmark(spark))
    assert clean_df.columns == docs.columns
    assert collect_rows(clean_df, "doc_id", "text") == sort_rows(
        doc
        for doc in DOCS
        if not reference_overlaps([doc], BENCHMARK_ITEMS, TilingConfig())
    )


def test_empty_documents_or_empty_benchmark(spark, either_join):
    assert flag_contaminated(documents(spark, []), benchmark(spark)).collect() == []
    assert drop_contaminated(
        documents(spark, DOCS), benchmark(spark, [])
    ).count() == len(DOCS)


def test_sample_documents_match_sql(spark, larger_sample_dir):
    expected = fetch_sql_rows(
        larger_sample_dir,
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)",
    )
    assert (
        collect_rows(
            queries.benchmark_contamination(spark, larger_sample_dir).filter(
                "contaminated"
            ),
            "doc_id",
        )
        == expected
    )
