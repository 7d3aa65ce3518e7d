"""Test that each pipeline stage removes only the seeded data that targets it."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfmine.llm.queries import PACKING_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    random_text,
    add_conflicting_columns,
)
from tests.llm.test_decontamination import REORDERED_UNSPACED, SHORT_ITEM, UNSPACED_ITEM
from tests.llm.test_tokenizing import reference_token_ids
from tests.support import make_df, sort_rows, collect_rows

# The benchmark item is synthetic.
BENCHMARK_ITEM = random_text(2000, 30)
PASSAGE = "\n".join(random_text(seed, 10) for seed in range(3000, 3030))
SEEDED_DOCS = [
    (100, f"{random_text(600, 70)}\n{PASSAGE}"),
    (101, f"{random_text(600, 70)}\n{PASSAGE}"),
    (102, f"{random_text(602, 70)}\n{PASSAGE}"),
    (103, random_text(603, 400)),
    (104, random_text(603, 400).replace("b", "B")),
    (105, f"{random_text(605, 70)} {BENCHMARK_ITEM}"),
    (106, f"{random_text(606, 70)} {SHORT_ITEM}"),
    (107, f"{random_text(607, 70)} {REORDERED_UNSPACED}"),
    (108, f"A stub.\n{PASSAGE}"),
]


def write_inputs(spark, input_dir, rows):
    docs = add_conflicting_columns(documents(spark, rows), "n_lines", "kept", "ids")
    docs = docs.selectExpr("*", "bigint(length(text)) n_chars")
    docs.write.parquet(f"{input_dir}/documents.parquet")
    append_benchmark_items(
        spark, input_dir, [BENCHMARK_ITEM, SHORT_ITEM, UNSPACED_ITEM]
    )
    return docs


def append_benchmark_items(spark, input_dir, texts):
    make_df(spark, "item_id long, text string", enumerate(texts)).write.parquet(
        f"{input_dir}/benchmark.parquet", "append"
    )


def test_stages_drop_expected_documents_and_rerun_reuses_outputs(spark, tmp_path):
    docs = write_inputs(spark, tmp_path, EDGE_CASE_DOCS + SEEDED_DOCS)
    sequences = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    remaining_ids = [doc_id for doc_id, _ in EDGE_CASE_DOCS + SEEDED_DOCS]
    dropped_ids_by_stage = [
        [0, 1, 2, 3, 4, 5, None, 10, 12],
        [101, 108],
        [6, 2**63 - 1, 104],
        [105, 106, 107],
    ]
    for (name, _), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}/*/*")
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert stage_df.dtypes == docs.dtypes and collect_rows(
            stage_df, "doc_id"
        ) == sort_rows(zip(remaining_ids))

    final_rows = stage_df.collect()
    assert all(
        row.n_chars == len(row.text) and row.n_lines == "mine" for row in final_rows
    )
    assert [
        row.doc_id
        for row in final_rows
        if (row.doc_id, row.text) not in EDGE_CASE_DOCS + SEEDED_DOCS
    ] == [102]
    packed = [
        (row.doc_id, row.start + offset, token_id)
        for row in sequences.collect()
        for offset, token_id in enumerate(row.ids)
    ]
    expected = [
        (row.doc_id, *token)
        for row in final_rows
        for token in enumerate(reference_token_ids(PACKING_TOKENIZER, row.text))
    ]
    assert sort_rows(packed) == sort_rows(expected)

    paths_before_rerun = set(tmp_path.rglob("*"))
    assert (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count()
        == sequences.count()
    )
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_changed_inputs_rerun_only_affected_stages(spark, tmp_path):
    def run_pipeline():
        packed = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        output_counts = [
            len(list(tmp_path.glob(f"out/{name}/*")))
            for name, _ in corpus_pipeline.STAGES
        ]
        return {row.doc_id for row in packed.select("doc_id").collect()}, output_counts

    docs = write_inputs(
        spark, tmp_path, [(1, random_text(1, 60)), (2, random_text(2, 60))]
    )
    assert run_pipeline() == ({1, 2}, [1, 1, 1, 1, 1])
    append_benchmark_items(spark, tmp_path, [random_text(2, 20)])
    assert run_pipeline() == ({1}, [1, 1, 1, 2, 2])
    new_docs = docs.limit(1).withColumns(
        {"doc_id": F.lit(3).cast("long"), "text": F.lit(random_text(3, 60))}
    )
    new_docs.write.parquet(f"{tmp_path}/documents.parquet", "append")
    assert run_pipeline() == ({1, 3}, [2, 2, 2, 3, 3])


@pytest.mark.parametrize("name", ["line_dedup", "decontamination"])
def test_stages_preserve_unaffected_edge_case_rows(spark, tmp_path, name):
    docs = write_inputs(spark, tmp_path, EDGE_CASE_DOCS)
    assert collect_rows(
        dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    ) == collect_rows(docs)


def test_empty_input(spark, tmp_path):
    write_inputs(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
