"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///prepared

The input directory must contain the ``documents`` and ``benchmark`` tables. Each stage reads the persisted output
of the previous one. All stages except the last preserve the input schema, including any extra columns.
"""

import argparse
import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmine.llm.decontamination import TilingConfig, drop_contaminated
from shelfmine.llm.line_dedup import ChunkingConfig, remove_duplicate_chunks
from shelfmine.llm.packing import pack_documents
from shelfmine.llm.quality import QualityRules, drop_low_quality
from shelfmine.llm.queries import END_ID, PACKING_TOKENIZER
from shelfmine.llm.rows import unwrap_input_row
from shelfmine.llm.simhash import drop_near_duplicates
from shelfmine.llm.tokenizing import resolve_tokenizer_path
from shelfmine.session import build_session
from shelfmine.sources.library import Library
from shelfmine.sources.versions import VersionStore
from shelfmine.workspace import new_scratch_path

QUALITY = QualityRules()
CHUNKING = ChunkingConfig()
SIMHASH = {"shingle_words": 3, "max_distance": 2}
TILING = TilingConfig()


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, including those with null or empty text.

    Each row is evaluated independently on its full text, so IDs and duplicate rows have no effect.
    Empty input produces empty output.
    """
    return drop_low_quality(docs, QUALITY)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove chunks of lines that occur earlier in the corpus, then drop documents that became too short.

    ``n_chars``, if present, is recomputed for modified texts. Null, empty and single-line texts pass through
    unchanged, and long texts are scanned in full. A duplicate chunk is kept in the document with the smallest ID
    (nulls last), and rows with the same ID and text get the same result. Empty input produces empty output.
    """
    # Nest the input columns in a struct so that the operator's count columns cannot overwrite them.
    input_row = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = remove_duplicate_chunks(
        docs.select("doc_id", "text", input_row), CHUNKING
    )
    is_modified = F.col("n_removed_lines") > 0
    filtered_df = deduped_df.filter(
        ~is_modified
        | F.col("text").rlike(rf"\A(?:\s*+\S++){{{max(QUALITY.min_words, 1)}}}")
    )
    if "n_chars" not in docs.columns:
        return unwrap_input_row(filtered_df, ["text"])
    n_chars = F.when(
        is_modified, F.length("text").cast(docs.schema["n_chars"].dataType)
    ).otherwise(F.col("row.n_chars"))
    return unwrap_input_row(
        filtered_df.withColumn("n_chars", n_chars), ["text", "n_chars"]
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the one with the smallest ID (nulls last).

    Exact duplicate rows belong to the same cluster, as do all texts without words. Long texts are not truncated.
    Empty input produces empty output.
    """
    return drop_near_duplicates(docs, **SIMHASH)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row, including duplicates, whose text contains a benchmark item, regardless of either's length.

    Null and empty texts are kept. Empty input produces empty output.
    """
    return drop_contaminated(
        docs, Library(spark, sf_dir).as_stored("benchmark"), TILING
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the token IDs of every row, including duplicates, into sequences of power-of-two length, up to 4096.

    A null or empty text produces only the end token ID. ``doc_id`` is the only input column carried over.
    Empty input produces empty output.
    """
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID, ordered=False
    ).sequences()


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequences.

    Each stage writes Parquet to its own subdirectory of ``output_dir``, which defaults to a new directory in the
    shared scratch space. When rerun with the same ``output_dir``, a stage is skipped only if it has already completed
    with the same input files and configuration, both for itself and for all upstream stages.
    """
    library = Library(spark, sf_dir)
    cache_keys = compute_stage_cache_keys(library) if output_dir else {}
    docs = library.as_stored("documents")
    output_dir = output_dir or new_scratch_path(spark)
    for name, stage in STAGES:
        store = VersionStore(spark, f"{output_dir}/{name}/{cache_keys.get(name, '')}")
        committed_paths = store.finished()
        docs = (
            spark.read.parquet(committed_paths[1])
            if committed_paths
            else store.write(1, stage(spark, docs, sf_dir))
        )
    return docs


def compute_stage_cache_keys(library: Library) -> dict[str, str]:
    """Return a cache key per stage, hashed from all inputs and configuration that its output depends on."""

    def fingerprint_table(table: str) -> tuple:
        file_hash = F.xxhash64(
            *(
                f"_metadata.{name}"
                for name in ("file_path", "file_size", "file_modification_time")
            )
        )
        return tuple(
            library.as_stored(table)
            .select(file_hash.alias("file"))
            .distinct()
            .agg(F.bit_xor("file"))
            .first()
        )

    tokenizer_hash = hashlib.sha256(
        Path(resolve_tokenizer_path(PACKING_TOKENIZER)).read_bytes()
    ).hexdigest()
    documents_hash, benchmark_hash = map(fingerprint_table, ("documents", "benchmark"))
    stage_inputs = [
        (documents_hash, QUALITY),
        CHUNKING,
        SIMHASH,
        (benchmark_hash, TILING),
        (tokenizer_hash, END_ID),
    ]
    digests = (
        hashlib.sha256(repr(stage_inputs[: i + 1]).encode()).hexdigest()[:16]
        for i in range(len(stage_inputs))
    )
    return dict(zip((name for name, _ in STAGES), digests, strict=True))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input_dir", help="folder of the tables documents and benchmark"
    )
    parser.add_argument("output_dir", help="folder for the result of each stage")
    folders = parser.parse_args()
    run(
        build_session("shelfmine corpus pipeline"),
        folders.input_dir,
        folders.output_dir,
    )
