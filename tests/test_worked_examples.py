"""Tests that check analyses of a small synthetic library against hand-computed results.

Excluding the stop words "the" and "book", as well as "thou", the word counts per chapter are:

    book 1 "Tides", chapter 1: sea 3, love 1      chapter 2: sea 1, death 2      front matter: love, preface
    book 2 "Ash",   chapter 1: ash 3, love 2, elm 2, fir, oak, yew
    book 3, not in the catalog, has no chapter: sea
"""

from datetime import UTC, datetime
from math import exp, log

import pytest

from shelfmine import cli
from shelfmine.sources.library import CustomStopWords
from shelfmine.sources.results import get_latest_run
from tests.support import assert_same_rows, make_df, collect_rows, write_table

JANUARY = datetime(2025, 1, 5, tzinfo=UTC)
MARCH = datetime(2025, 3, 1, tzinfo=UTC)
LINES = [
    (1, 0, "Love preface"),
    (1, 2, "BOOK "),
    (1, 3, "The sea, sea, SEA! thou love"),
    (1, 4, None),
    (1, 7, "BOOK "),
    (1, 9, "sea death death"),
    (2, 1, "BOOK "),
    (2, 2, "ash ash ash love love"),
    (2, 3, "elm elm fir oak yew"),
    (3, 0, "sea"),
]
TABLES = {
    "book_lines": [(*line, JANUARY) for line in [*LINES, LINES[2]]],
    "book_files": [
        ("old.txt", 1, JANUARY, "sea sea sky ash"),
        (
            "new.txt",
            1,
            MARCH,
            "\N{ZERO WIDTH NO-BREAK SPACE}sea ash\r\n\r\n*** END OF\n",
        ),
        ("note [1].txt", None, JANUARY, "*** START OF\nChapter sea\rsea"),
        ("empty.txt", 2, MARCH, ""),
    ],
    "book_catalog": [
        (0, "Tides", 5, "en/fr", True, "public domain"),
        (1, "Tides", 5, "en", True, "public domain"),
        (8, "Tides", 5, "en", True, "public domain"),
        (9, "Tides", None, "en", True, "public domain"),
        (2, "Ash", 6, "en", True, "public domain"),
        (7, "Elm", 6, "en", True, "public domain"),
    ],
    "reading_list": [(1, "Tides"), (2, "Tides"), (3, "Ash"), (4, "\tElm"), (5, None)],
    "stop_words": [
        ("the", "basic"),
        ("the", "broad"),
        ("book", "broad"),
        ("of", "basic"),
        ("Sea", "basic"),
        ("", "basic"),
    ],
    "emotion_lexicon": [
        ("love", "positive", 1),
        ("love", "positive", 1),
        ("love", "joy", 1),
        ("death", "negative", 1),
        ("death", "negative", 0),
        ("yew", "negative", 1),
        ("bliss", "joy", 1),
        ("sea", "fear", 0),
        ("ash", "fear", None),
    ],
    "documents": [
        (1, "b a a c", "en"),
        (2, "c", "en"),
        (3, "", "en"),
        (4, "f e d c b a", None),
    ],
    "model_terms": [
        (1, 1, "love", 0.5),
        (1, 1, "sea", 0.5),
        (1, 2, "love", 0.25),
        (1, 2, "sea", 0.75),
    ],
    "model_documents": [
        (1, "x", 1, 0.8, 10),
        (1, "x", 2, 0.2, 10),
        (1, "y", 1, 0.4, 30),
        (1, "y", 2, 0.6, 30),
    ],
    "sweep_samples": [
        *[(1, 10, 1, -100.0), (1, 10, 1, -100.0), (1, 10, 2, -102.0)],
        *[(1, 15, 1, None), (1, 20, 1, -90.0), (1, 25, 1, -90.0), (2, 10, 1, -5.0)],
    ],
}
TEN_TOPIC_SCORE = -102 - log((1 + exp(-2)) / 2)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for table, rows in TABLES.items():
        write_table(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def test_collocation_lift_includes_rare_bigrams_in_totals(spark, tmp_path):
    texts = (
        ["deep sea"] * 5
        + ["deep sky"] * 4
        + ["red sea", "old oak", "the sea", "walt sea"]
    )
    write_table(
        tmp_path / "book_lines.parquet",
        "book_lines",
        [(1, *line, JANUARY) for line in enumerate(texts)],
    )
    write_table(tmp_path / "stop_words.parquet", "stop_words", TABLES["stop_words"])
    collocations_df = cli.get_standalone_commands()["bigram_collocations"](
        spark, str(tmp_path)
    )
    assert_same_rows(
        collect_rows(collocations_df), [("deep", "sea", 5, 5 * 11 / (9 * 6))]
    )


def test_custom_stop_words_apply_globally_or_per_book(spark, folder, tmp_path):
    make_df(
        spark, "book_id long, word string", [(2, "love"), (2, "sea"), (1, "death")]
    ).write.parquet(f"{tmp_path}/names")
    options = [
        "--stop-words",
        "Elm",
        "fir",
        "oak",
        "--book-stop-list",
        f"{tmp_path}/names",
    ]
    cli.main(["word_counts", folder, *options, "--save", f"{tmp_path}/counts"])
    assert collect_rows(spark.read.parquet(f"{tmp_path}/counts"), "word", "n") == [
        ("ash", 3),
        ("love", 1),
        ("sea", 4),
        ("yew", 1),
    ]
    bar_table_df = cli.get_standalone_commands()["file_word_bar_table"](
        spark, folder, threshold=1, own=CustomStopWords(["sea"])
    )
    assert collect_rows(bar_table_df) == [("ash", 2, 1)]


def test_detected_names_are_removed_per_book_unless_stop_list_is_overridden(
    spark, tmp_path
):
    lines = [
        (1, 0, "Rose Rose Rose Rose Rose Rose sea thou"),
        (2, 0, "Rose Rose Rose Rose Rose the sea"),
    ]
    write_table(
        tmp_path / "book_lines.parquet",
        "book_lines",
        [(*line, JANUARY) for line in lines],
    )
    write_table(tmp_path / "stop_words.parquet", "stop_words", TABLES["stop_words"])
    run_study = cli.get_standalone_commands()["custom_stop_study_run"]
    result_df = run_study(
        spark, str(tmp_path), f"{tmp_path}/out", cloud_threshold=2, bar_threshold=1
    )
    assert collect_rows(result_df) == [
        ("rose", 5, 6, "black", 2),
        ("sea", 2, 0, "gray", 1),
        ("thou", 0, 1, "gray", None),
    ]
    stop_lists_df = get_latest_run(spark, f"{tmp_path}/out").read("stop_lists")
    assert collect_rows(stop_lists_df) == [
        (1, "rose", 6, "name"),
        (1, "thou", 1, "own word"),
    ]

    make_df(spark, "book_id long, word string", [(2, "sea")] * 2).write.parquet(
        f"{tmp_path}/edited"
    )
    override_result_df = run_study(
        spark, str(tmp_path), words=[], names=f"{tmp_path}/edited"
    )
    assert collect_rows(override_result_df, "word", "n", "removed") == [
        ("rose", 11, 0),
        ("sea", 1, 1),
        ("thou", 1, 0),
    ]
