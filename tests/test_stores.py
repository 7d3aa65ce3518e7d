"""Tests for the line store and search index: incremental loads, restarts and data skipping."""

import re
import shutil
from pathlib import Path

import pytest
from hypothesis import assume, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from shelfmine.cli import get_standalone_commands, main
from shelfmine.functions.patterns import extract_required_literals
from shelfmine.jobs.stores import index_lines, library_store_run
from shelfmine.jobs.stores_sql import LIBRARY_STORE_RUN
from shelfmine.sources import search_index
from shelfmine.sources.line_store import LineStore
from shelfmine.sources.results import get_latest_run
from shelfmine.sources.search_index import SearchIndex
from shelfmine.sources.versions import VersionStore
from tests.odd_library import NEW_YEAR
from tests.support import (
    assert_matches_sql,
    make_df,
    sort_rows,
    collect_schema_and_rows,
    collect_rows,
    settings,
    fetch_sql_rows,
    write_table,
)

SEARCH_SCHEMA = "kind string, pattern string"
ANALYSIS_COMMANDS = [
    *(
        "chapter_lines",
        "word_counts",
        "titled_lines",
        "cross_line_bigram_counts",
        "chunk_word_counts",
    ),
    *(
        "quote_search",
        "quote_search_all",
        "keyword_companion_words",
        "phrase_study_run",
        "listed_word_contrast",
    ),
]


@pytest.fixture
def loads(odd_dir, tmp_path):
    """Split the edge-case library's rows into two input directories, with books and duplicate lines spanning both."""
    rows = fetch_sql_rows(odd_dir, "FROM book_lines")
    for i in range(2):
        write_table(tmp_path / f"load{i}/book_lines.parquet", "book_lines", rows[i::2])
    return [f"{tmp_path}/load{i}" for i in range(2)]


def run_interrupted(monkeypatch, job, *args):
    def fail(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionStore, "finish", fail)
        job(*args)


def test_incremental_repeated_and_interrupted_loads_produce_same_store(
    spark, odd_dir, loads, tmp_path, monkeypatch
):
    store_dir = f"{tmp_path}/it's a store"
    library_store_run(spark, loads[0], store_dir, buckets=3)
    run_interrupted(monkeypatch, library_store_run, spark, loads[1], store_dir)
    library_store_run(spark, loads[1], store_dir)
    assert_matches_sql(
        collect_schema_and_rows(library_store_run(spark, loads[0], store_dir)),
        odd_dir,
        LIBRARY_STORE_RUN,
    )
    lines = fetch_sql_rows(
        odd_dir, "SELECT DISTINCT book_id, line_no, text FROM book_lines"
    )
    assert (
        collect_rows(LineStore(spark, store_dir).lines(), "book_id", "line_no", "text")
        == lines
    )

    gaps = collect_rows(get_latest_run(spark, f"{store_dir}/reports").read("gaps"))
    stored_line_nos = {line_no for book_id, line_no, _ in lines if book_id == 1}
    missing = [
        line_no
        for book_id, first, last in gaps
        if book_id == 1
        for line_no in range(first, last + 1)
    ]
    assert (
        missing == sorted(set(range(max(stored_line_nos))) - stored_line_nos)
        and (8, 0, 2**40 - 1) in gaps
    )
    assert not spark.catalog.listTables()


SEARCHES = [
    *(
        ("literal", text)
        for text in ("love", "a", "風古", "石", "\U00020bb7", "ve m", "U.S.A.")
    ),
    *(("literal", text) for text in ("", "absent", "e sea sea")),
    *(
        ("regex", text)
        for text in (
            "wom[ae]n",
            "^BOOK I$",
            "ships?'s|o’er",
            r"\d\.\d+",
            "(?i)ISHMAEL",
            "^$",
            "zz+|qq",
        )
    ),
    *[("literal", "love"), ("literal", "(unclosed"), ("literal", None)],
]


@pytest.mark.parametrize("listed", [0, 400])
def test_indexed_search_matches_full_scan(
    spark, odd_dir, loads, tmp_path, monkeypatch, listed
):
    monkeypatch.setattr(search_index, "MAX_LISTED", listed)
    monkeypatch.setattr(search_index, "BYTES_PER_VOLUME", 1000)
    index_dir = f"{tmp_path}/index"
    index_lines(spark, loads[0], index_dir)
    if listed:
        run_interrupted(monkeypatch, index_lines, spark, loads[1], index_dir)
        index_lines(spark, loads[1], index_dir)
    index_lines(spark, loads[1], index_dir)
    make_df(spark, SEARCH_SCHEMA, SEARCHES).write.parquet(
        f"{tmp_path}/searches.parquet"
    )
    main(
        [
            "answer_searches",
            str(tmp_path),
            "--index-dir",
            index_dir,
            "--output-dir",
            f"{tmp_path}/answers",
        ]
    )

    lines = fetch_sql_rows(
        odd_dir,
        "SELECT DISTINCT book_id, line_no, text FROM book_lines WHERE text IS NOT NULL",
    )
    expected = sort_rows(
        (kind, pattern, *line)
        for kind, pattern in set(SEARCHES[:-1])
        for line in lines
        if re.search(re.escape(pattern) if kind == "literal" else pattern, line[2])
    )
    results = get_latest_run(spark, f"{tmp_path}/answers")
    assert collect_rows(results.read("matches")) == expected
    assert collect_rows(results.read("unmatched")) == sort_rows(
        set(SEARCHES) - {row[:2] for row in expected}
    )
    assert results.read("reading").first().stored_lines == len(lines)


def test_selective_search_reads_only_matching_pages(spark, tmp_path):
    matching_lines = {7_000: "a white whale", 15_000: "鯨", 19_000: "whales blow"}
    rows = [
        (
            line_no % 3,
            line_no,
            matching_lines.get(line_no, f"the sea, day {line_no}"),
            NEW_YEAR,
        )
        for line_no in range(20_000)
    ]
    write_table(tmp_path / "book_lines.parquet", "book_lines", rows)
    index_lines(spark, str(tmp_path), f"{tmp_path}/index")
    searches = make_df(
        spark, SEARCH_SCHEMA, [("regex", r"whales?\b"), ("literal", "鯨")]
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matches, scan_stats = SearchIndex(spark, f"{tmp_path}/index").answer(searches)
        assert sorted(row.line_no for row in matches.collect()) == list(matching_lines)
    assert collect_rows(scan_stats, "lines", "stored_lines") == [(3 * 128, 20_000)]
    scans = matches._jdf.queryExecution().executedPlan().collectLeaves()
    row_metrics = (
        scans.apply(i).metrics().get("numOutputRows") for i in range(scans.size())
    )
    assert (
        max(metric.get().value() for metric in row_metrics if metric.isDefined()) < 1000
    )


def test_missing_stores_and_unknown_search_kind_raise_clear_errors(
    spark, odd_dir, tmp_path
):
    with pytest.raises(SystemExit, match="No run has finished"):
        main(["word_counts", odd_dir, "--line-store", str(tmp_path)])
    with pytest.raises(FileNotFoundError, match="no search index"):
        SearchIndex(spark, str(tmp_path)).size()
    with pytest.raises(ValueError, match="not 'glob'"):
        SearchIndex(spark, str(tmp_path)).answer(
            make_df(spark, SEARCH_SCHEMA, [("glob", "*")])
        )
    assert not list(Path(tmp_path).iterdir())


@pytest.mark.parametrize(
    "pattern, texts",
    [
        ("lov(e|ing)", [["lov"]]),
        ("[Dd]eath|dying", [["eath"], ["dying"]]),
        (r"^colou?r\b.*ab+c{0,2}d$", [["colo", "r", "ab", "d"]]),
        ("[0-9]{4}|year", [[], ["year"]]),
        *(
            (pattern, [[]])
            for pattern in (
                "(?i)sea",
                r"\x41bc",
                r"\Qa|b\E",
                r"\p{Lu}abc",
                "[a[b]]cde",
                "a(?=bc)",
            )
        ),
    ],
)
def test_extract_required_literals(pattern, texts):
    assert extract_required_literals(pattern) == texts


REGEX_ATOMS = st.sampled_from(["a", "b", "ab", ".", "[a|]", "[^(]", r"\|", r"\w"])
REGEX_PATTERNS = st.recursive(
    REGEX_ATOMS,
    lambda inner: st.builds(
        str.format,
        st.sampled_from(["{}{}", "{}|{}", "({}){}", "(?:{})*{}"]),
        inner,
        inner,
    )
    | st.builds(
        str.format,
        st.sampled_from(["{}?", "{}*?", "{}+", "{}++", "{}{{0,2}}", "{}{{2}}"]),
        REGEX_ATOMS,
    ),
    max_leaves=6,
)


@hypothesis_settings(max_examples=500, deadline=None, database=None)
@given(REGEX_PATTERNS, st.text("ab|", min_size=2, max_size=7))
def test_every_match_contains_required_literals(pattern, text):
    assume(match := re.search(pattern, text))
    assert any(
        all(literal in match[0] for literal in branch)
        for branch in extract_required_literals(pattern)
    )
