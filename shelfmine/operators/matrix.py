"""Sparse document-term matrices with deterministic term IDs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmine.functions.numeric import collect_ordered_list
from shelfmine.operators.frequency import sum_counts
from shelfmine.operators.ranking import most_frequent, with_global_row_number
from shelfmine.operators.skew import hybrid_broadcast_join, salted_join
from shelfmine.operators.tokens import stem_words
from shelfmine.workspace import materialize

VECTOR_SLICE_BITS = 16


@dataclass(frozen=True)
class TermMatrix:
    """A sparse matrix: its non-zero ``cells`` (document columns, ``term, n, term_id``) and its ``vocabulary``."""

    cells: DataFrame
    vocabulary: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return both DataFrames, keyed by output table name."""
        return {"term_matrix": self.cells, "vocabulary": self.vocabulary}


def aggregate_term_counts(counts: DataFrame) -> DataFrame:
    """Aggregate counts with one row per document and term into ``term, n, documents``."""
    return counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.count("*").alias("documents")
    )


def assign_term_ids(terms: DataFrame, column: str = "term") -> DataFrame:
    """Add ``<column>_id``, the zero-based index of each distinct term in code point order."""
    id_col = f"{column}_id"
    return with_global_row_number(terms, [column], id_col).withColumn(
        id_col, F.col(id_col).cast("int")
    )


def prune_vocabulary(
    counts: DataFrame, min_documents: int, max_terms: int
) -> DataFrame:
    """Keep the ``max_terms`` most frequent terms found in at least ``min_documents`` documents and assign IDs."""
    eligible_terms = aggregate_term_counts(counts).filter(
        F.col("documents") >= min_documents
    )
    return assign_term_ids(eligible_terms.orderBy(F.desc("n"), "term").limit(max_terms))


def build_document_term_matrix(
    counts: DataFrame, document_cols: Sequence[str] = ("document",)
) -> TermMatrix:
    """Build a `TermMatrix` from ``*document_cols, term, n`` counts. Pass a stored or materialized table."""
    vocabulary = assign_term_ids(aggregate_term_counts(counts))
    cells = hybrid_broadcast_join(
        counts, vocabulary.drop("n"), ["term"], document_cols, size="documents"
    )
    return TermMatrix(cells.drop("documents"), vocabulary)


def build_document_vectors(
    matrix: TermMatrix, document_cols: Sequence[str] = ("document",)
) -> DataFrame:
    """Return one sparse vector per document as ``*document_cols, vocabulary_size, words, term_ids, counts``.

    Each vector is sorted in slices of consecutive term IDs, so the task that assembles a very large
    document only has to concatenate packed arrays.
    """
    slices = matrix.cells.groupBy(
        *document_cols, F.shiftright("term_id", VECTOR_SLICE_BITS).alias("slice")
    ).agg(
        F.sum("n").alias("words"),
        F.sort_array(F.collect_list(F.struct("term_id", "n"))).alias("cells"),
    )
    vectors = slices.groupBy(*document_cols).agg(
        F.sum("words").alias("words"),
        F.flatten(collect_ordered_list("cells.term_id", by="slice")).alias("term_ids"),
        F.flatten(collect_ordered_list("cells.n", by="slice")).alias("counts"),
    )
    vocabulary_size = matrix.vocabulary.agg(F.count("*").cast("int")).scalar()
    return vectors.select(
        *document_cols,
        vocabulary_size.alias("vocabulary_size"),
        "words",
        "term_ids",
        "counts",
    )


def build_feature_vectors(
    matrix: TermMatrix,
    document_cols: Sequence[str] = ("document",),
    normalize: bool = False,
) -> DataFrame:
    """Convert `build_document_vectors` output to MLlib sparse vectors, returning ``*document_cols, words, features``.

    Vectors hold raw counts, L2-normalized if ``normalize`` is set. Their type is preserved when written to Parquet.
    """
    values = F.col("counts").cast("array<double>")
    if normalize:
        squared_norm = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x)
        values = F.zip_with(
            values,
            F.array_repeat(F.sqrt(squared_norm), F.size("counts")),
            lambda x, norm: x / norm,
        )
    fields = {
        "type": F.lit(0),
        "size": F.col("vocabulary_size"),
        "indices": F.col("term_ids"),
        "values": values,
    }
    # Spark SQL has no sparse vector constructor, but a JSON round trip builds one without leaving the JVM.
    vector_json = F.to_json(
        F.struct(
            F.struct(*(field.alias(name) for name, field in fields.items())).alias(
                "features"
            )
        )
    )
    features = F.from_json(vector_json, StructType().add("features", VectorUDT()))[
        "features"
    ].alias("features")
    return build_document_vectors(matrix, document_cols).select(
        *document_cols, "words", features
    )


def build_stem_matrix(word_counts: DataFrame) -> DataFrame:
    """Build a sparse word-by-stem matrix, returning ``word, stem, word_id, stem_id, n``."""
    words = assign_term_ids(materialize(stem_words(word_counts)), "word")
    stems = assign_term_ids(
        words.groupBy("stem").agg(F.count("*").alias("forms")), "stem"
    )
    return salted_join(words, stems, ["stem"], ["word"], size="forms").select(
        "word", "stem", "word_id", "stem_id", "n"
    )


def count_stems(counts: DataFrame, document_col: str = "document") -> DataFrame:
    """Sum per-document word counts by ``stem``, adding each stem's most frequent word in the corpus as ``usual_word``."""
    counts = materialize(counts)
    word_forms = materialize(
        stem_words(
            counts.groupBy("word").agg(
                F.sum("n").alias("n"), F.count("*").alias("cells")
            )
        )
    )
    top_forms = word_forms.groupBy("stem").agg(
        most_frequent("word").alias("usual_word"), F.count("*").alias("forms")
    )
    lookup = salted_join(
        word_forms.drop("n"), top_forms, ["stem"], ["word"], size="forms"
    )
    stemmed = salted_join(counts, lookup, ["word"], [document_col], size="cells")
    return sum_counts(stemmed, document_col, "stem", "usual_word").select(
        document_col, "stem", "n", "usual_word"
    )
