"""Tests for tokenization, text cleaning and phrases, using hand-computed examples."""

import math

import pytest
from pyspark.sql import functions as F
from shelfmine.functions.numeric import log_gamma
from shelfmine.functions.words import unicode_words, words
from shelfmine.operators.chapters import segment_chapters
from shelfmine.operators.columns import separate_column, unite_columns
from shelfmine.operators.frequency import count_rows, count_words
from shelfmine.operators.ranking import global_top_n
from shelfmine.operators.tokens import remove_stop_words
from shelfmine.plans.words import unspaced_script_tokens
from tests.support import LINE_SCHEMA, make_df, collect_rows

POEMS = {
    1: [
        "A Small Preface",
        "BOOK I",
        "Thou green sea, green sea waves!",
        "",
        "The woman and the man love the sea.",
        "BOOK II",
        "Love and death; thy ship's bell",
        "Book of gloves for a woman",
        " BOOK III",
    ],
    2: ["BOOK I", "Walt sings green sea thou", "Death", None],
}


@pytest.fixture
def poems(spark):
    rows = [
        (book, line_no, text)
        for book, lines in POEMS.items()
        for line_no, text in enumerate(lines)
    ]
    return make_df(spark, LINE_SCHEMA, rows)


@pytest.fixture
def stop_words(spark):
    return make_df(
        spark,
        "word string",
        [(word,) for word in ["a", "and", "the", "the", "of", "for", "i", None]],
    )


def apply_splitter(spark, splitter, texts):
    return dict(
        make_df(spark, "text string", [(text,) for text in texts])
        .select("text", splitter("text"))
        .collect()
    )


def test_words(spark):
    expected = {
        "The ship's bell, well-worn--rang!": [
            "the",
            "ship's",
            "bell",
            "well",
            "worn",
            "rang",
        ],
        "O’er 3.14 and 1,000 waves": ["o’er", "3.14", "and", "1,000", "waves"],
        "'tis _fine_ U.S.A. end.Next": ["tis", "_fine_", "u.s.a", "end.next"],
        "x.1 a:b": ["x", "1", "a", "b"],
        "Été ÜBER Straße 風古石": ["été", "über", "straße", "風古石"],
        "*** %%%": [],
        "a1" * 50_000: ["a1" * 50_000],
        "a\U00020bb7" * 50_000: ["a\U00020bb7" * 50_000],
        None: None,
    }
    assert apply_splitter(spark, words, expected) == expected


def test_unicode_words(spark):
    expected = {
        "風古，Jojer石\U00020bb7": ["風", "古", "jojer", "石", "\U00020bb7"],
        "コーヒーを飲む": ["コーヒー", "を", "飲", "む"],
        "น้ำดี": ["น้", "ำ", "ดี"],
        "The ship's 3.14 a:b well-worn x_1 Лязоль": [
            "the",
            "ship's",
            "3.14",
            "a:b",
            "well",
            "worn",
            "x_1",
            "лязоль",
        ],
        "e\N{COMBINING ACUTE ACCENT}te\N{ZERO WIDTH SPACE}b": [
            "e\N{COMBINING ACUTE ACCENT}te",
            "b",
        ],
        "a1" * 50_000: ["a1" * 50_000],
    }
    assert apply_splitter(spark, unicode_words, expected) == expected


def test_unspaced_scripts_are_tokenized(spark, odd_dir):
    tokens = collect_rows(unspaced_script_tokens(spark, odd_dir))
    assert {"風", "古", "石", "ship's"} <= {word for *_, word in tokens}
    assert len({token[:3] for token in tokens}) == len(tokens)


def test_chapter_numbering_restarts_per_book(poems):
    assert collect_rows(count_rows(segment_chapters(poems), "book_id", "chapter")) == [
        (1, 1, 4),
        (1, 2, 4),
        (2, 1, 4),
    ]


def test_heading_pattern_is_configurable(poems):
    chapters = count_rows(
        segment_chapters(poems, r"(?i)^\s*book "), "book_id", "chapter"
    )
    assert collect_rows(chapters) == [
        (1, 1, 4),
        (1, 2, 2),
        (1, 3, 1),
        (1, 4, 1),
        (2, 1, 4),
    ]


def test_top_words_keep_ties(poems, stop_words):
    counts = remove_stop_words(
        count_words(segment_chapters(poems)), stop_words, ["thee", "thy", "thou"]
    )
    expected = {"book": 5, "sea": 4, "green": 3, "death": 2, "love": 2, "woman": 2}
    assert dict(collect_rows(global_top_n(counts, "n", 5), "word", "n")) == expected


def test_separate_and_unite_columns_round_trip(spark):
    phrases = make_df(spark, "phrase string, n int", [("green sea", 3), ("sea", 1)])
    separated = separate_column(phrases, "phrase", ["word1", "word2"], " ")
    assert collect_rows(separated) == [("green", "sea", 3), ("sea", None, 1)]
    assert collect_rows(
        unite_columns(separated, "phrase", ["word1", "word2"], " ")
    ) == [("green sea", 3), ("sea NA", 1)]


def test_log_gamma(spark):
    values = make_df(spark, "x double", [(x,) for x in (0.1, 1.0, 1.1, 7.5, 1e4, 1e13)])
    for x, result in values.select("x", log_gamma(F.col("x"))).collect():
        assert result == pytest.approx(math.lgamma(x), rel=1e-12, abs=1e-9)
