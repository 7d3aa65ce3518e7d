import pytest

from shelfmine.sources import keyed_table
from shelfmine.sources.keyed_table import KeyedTable
from shelfmine.sources.library import Library, SchemaError
from shelfmine.sources.results import get_latest_run, new_run
from shelfmine.sources.text_folder import read_text_folder, write_text_folder
from shelfmine.sources.versions import VersionStore
from shelfmine.sources.word_lists import (
    default_stop_words,
    read_lexicon,
    read_stop_list,
)
from tests.support import make_df, sort_rows, collect_rows
from tests.test_scaling import explain_plan


def test_schema_check_reports_all_mismatches(spark, tmp_path):
    make_df(spark, "word int, extra int", [(1, 2)]).write.parquet(
        f"{tmp_path}/stop_words.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="word should be string but is int; lexicon should be string but is missing",
    ):
        Library(spark, str(tmp_path)).check("stop_words")


def test_text_folder_round_trip_preserves_names_and_bytes(spark, tmp_path):
    files = [
        ("a b+c [1] {2}.txt", "\N{ZERO WIDTH NO-BREAK SPACE}one\r\ntwo\n"),
        ("_hidden", "same"),
        (".hidden", "same"),
        ("../outside", "x"),
        ("12:30 100%25.gz", "風"),
        ("..", "dots"),
        (".a.crc", "no checksum"),
        ("50% off", "plain"),
    ]
    folder = tmp_path / "my texts"
    write_text_folder(
        make_df(spark, "doc_id string, text string", [*files, ("none", None)]), folder
    )
    assert collect_rows(
        read_text_folder(spark, folder, escaped_names=True)
    ) == sort_rows(files)
    assert all(
        (folder / name).read_bytes() == text.encode()
        for name, text in [*files[:3], files[-1]]
    )
    assert [path.name for path in tmp_path.iterdir()] == ["my texts"]


def test_read_text_folder_includes_hidden_files_and_special_names(spark, tmp_path):
    names = [
        "a.txt",
        "_x.txt",
        ".x.txt",
        "a: b.txt",
        "_é %41#?.txt",
        "notes.md",
        "_notes.gz",
    ]
    folder = tmp_path / "shelf [1]"
    (folder / "_inner").mkdir(parents=True)
    (folder / "_SUCCESS").touch()
    for name in names:
        (folder / name).write_text(f"text of {name}")
    assert collect_rows(read_text_folder(spark, folder)) == sort_rows(
        (name, f"text of {name}") for name in names
    )
    assert collect_rows(
        read_text_folder(spark, f"{tmp_path}/shelf*/*.txt"), "doc_id"
    ) == sort_rows(zip(names[:5]))
    with pytest.raises(FileNotFoundError):
        read_text_folder(spark, tmp_path / "missing")


def test_write_text_folder_does_not_overwrite(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_text_folder(
            make_df(spark, "doc_id string, text string", [("mine.txt", "new")]),
            tmp_path,
        )
    assert collect_rows(read_text_folder(spark, f"{tmp_path}/*.txt")) == [
        ("mine.txt", "keep")
    ]


def test_stop_list_file(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        'word,lexicon\nthe,basic\nsea ,broad\n,basic\n"",broad\n'
    )
    accepted, rejected = read_stop_list(spark, f"{tmp_path}/list.csv")
    assert collect_rows(accepted) == [("sea ", "broad"), ("the", "basic")]
    assert collect_rows(rejected, "lexicon", "reason") == [
        ("basic", "no word"),
        ("broad", "no word"),
    ]


def test_lexicon_file(spark, tmp_path):
    (tmp_path / "lexicon.tsv").write_text(
        "love\tjoy\t1\nsea\tjoy\t0\n\tjoy\t1\nsky\tfear\tyes\nash\tfear\t2\n"
    )
    accepted, rejected = read_lexicon(spark, f"{tmp_path}/lexicon.tsv")
    assert collect_rows(accepted) == [("love", "joy", 1), ("sea", "joy", 0)]
    expected = [
        ("ash", "flag is not 0 or 1"),
        ("sky", "flag is not 0 or 1"),
        (None, "no word"),
    ]
    assert collect_rows(rejected, "word", "reason") == expected


def test_default_stop_words(spark):
    assert ("the", "english") in collect_rows(default_stop_words(spark))


def test_latest_run_ignores_interrupted_runs(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_latest_run(spark, tmp_path)
    with new_run(spark, tmp_path) as results:
        results.write("numbers", spark.range(2))
    with pytest.raises(InterruptedError), new_run(spark, tmp_path) as results:
        results.write("numbers", spark.range(5))
        raise InterruptedError
    assert get_latest_run(spark, tmp_path).read("numbers").count() == 2
    with new_run(spark, tmp_path) as results:
        results.write("numbers", spark.range(3))
    assert get_latest_run(spark, tmp_path).read("numbers").count() == 3


def test_version_store_discards_only_versions_it_wrote(spark, tmp_path):
    VersionStore(spark, tmp_path).write(1, spark.range(1))
    second_store = VersionStore(spark, tmp_path)
    for version in (2, 3):
        second_store.write(version, spark.range(1))
    second_store.discard_own(before=3)
    assert list(second_store.finished()) == [1, 3]


@pytest.mark.parametrize(
    "changes_per_snapshot, spread_by", [(1, ["word"]), (2, []), (16, [])]
)
def test_keyed_table(spark, tmp_path, monkeypatch, changes_per_snapshot, spread_by):
    monkeypatch.setattr(keyed_table, "CHANGES_PER_SNAPSHOT", changes_per_snapshot)
    schema = "book int, word string"
    table = KeyedTable(spark, tmp_path, schema, ["book"], spread_by)
    assert collect_rows(table.read()) == []

    table.upsert(make_df(spark, schema, [(1, "a"), (1, "b"), (2, "c"), (3, "d")]))
    first_state = table.read()
    table.upsert(
        make_df(spark, schema, [(1, "e")]),
        replacing=make_df(spark, "book int", [(1,), (2,)]),
    )
    for _ in range(2):
        table.upsert(make_df(spark, schema, [(4, "f")]), version=3)
    table.upsert(make_df(spark, schema, [(3, "g")]))

    assert collect_rows(table.read()) == [(1, "e"), (3, "g"), (4, "f")]
    assert collect_rows(table.read(before=3)) == [(1, "e"), (3, "d")]
    assert first_state.count() == 4


def test_keyed_table_cleans_up_old_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "CHANGES_PER_SNAPSHOT", 2)
    monkeypatch.setattr(keyed_table, "DEFAULT_BUCKETS", 1)
    table = KeyedTable(spark, tmp_path, "id long", key=["id"])
    for i in range(9):
        table.upsert(spark.range(i, i + 1))
    assert collect_rows(table.read()) == [(i,) for i in range(9)]
    assert len(list(tmp_path.glob("*/v*"))) == 4


def test_single_key_upsert_reads_and_rewrites_only_its_bucket(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return KeyedTable(
            spark, tmp_path, "book long, word long", ["book"], spread_by=["word"]
        )

    monkeypatch.setattr(keyed_table, "CHANGES_PER_SNAPSHOT", 2)
    open_table().upsert(spark.range(200).selectExpr("id % 50 AS book", "id AS word"))
    initial_files = set(tmp_path.rglob("*.parquet"))
    assert len({file.parent.name for file in initial_files}) == 8

    monkeypatch.setattr(keyed_table, "DEFAULT_BUCKETS", 3)
    update_df = make_df(spark, "book long, word long", [(7, -1)])
    open_table().upsert(update_df)
    assert "Window" not in explain_plan(open_table().read())
    open_table().upsert(update_df)
    (bucket,) = {
        file.parent.name for file in set(tmp_path.rglob("*.parquet")) - initial_files
    }
    assert [path.name for path in tmp_path.glob("snapshots/*/*=*")] == [bucket]
    assert [
        file.split("/")[-2]
        for file in open_table().read_buckets(update_df).inputFiles()
    ] == [bucket]
    assert collect_rows(open_table().read()) == sorted(
        [(7, -1), *((word % 50, word) for word in range(200) if word % 50 != 7)]
    )
