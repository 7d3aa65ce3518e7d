"""Schemas and readers for the input tables. Each is a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmine.filesystem import SparkPath
from shelfmine.operators.chapters import HEADING_PATTERN
from shelfmine.sources.line_store import STORE_SETTING, LineStore
from shelfmine.sources.results import list_stored_models

SCHEMAS = {
    "book_lines": "book_id bigint, line_no bigint, text string, fetched_at timestamp",
    "book_files": "doc_id string, book_id bigint, modified_at timestamp, text string",
    "book_catalog": (
        "book_id bigint, title string, author_id bigint, language string, has_text boolean, rights string"
    ),
    "reading_list": "entry_id bigint, title string",
    "stop_words": "word string, lexicon string",
    "emotion_lexicon": "word string, sentiment string, flag int",
    "unspaced_words": "word string, cost int",
    "model_terms": "model_id bigint, topic int, term string, beta double",
    "model_documents": "model_id bigint, document string, topic int, gamma double, doc_length bigint",
    "sweep_samples": "sweep_id bigint, topics int, iteration int, log_likelihood double",
    "documents": "doc_id bigint, text string, lang string",
    "pages": "page_id bigint, html string",
}

# Maps input table names to the output names of a fitted model's two tables and a sampling chain's log.
_STORED_MODEL_TABLES = {
    "model_terms": "beta",
    "model_documents": "gamma",
    "sweep_samples": "samples",
}

# A filter on book IDs. None selects all books.
BookIds = Sequence[int] | None


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong type."""


def validate_schema(df: DataFrame, table_name: str) -> None:
    """Raise `SchemaError` unless ``df`` has the table's declared columns and types. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[table_name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


@dataclass(frozen=True)
class CustomStopWords:
    """User-defined words to exclude from word counts, in addition to the stop lists.

    ``words`` are excluded from all books. ``per_book`` is the path of a Parquet table of ``book_id, word``, such as
    the saved result of ``name_stop_candidates``, whose words are excluded only from the corresponding book.
    """

    words: Sequence[str] = ()
    per_book: str | None = None


@dataclass(frozen=True)
class Library:
    """Reader for the tables in ``folder``, optionally filtered by book. Lines matching ``heading`` start chapters.

    If ``model_dir`` is set to a training output folder or a model store, its models replace the imported ones.
    If the session's `STORE_SETTING` points to a `LineStore`, that store replaces the downloaded lines.
    """

    spark: SparkSession
    folder: str
    book_ids: BookIds = None
    heading: str = HEADING_PATTERN
    model_dir: str | None = None
    own: CustomStopWords = CustomStopWords()

    def check(self, *table_names: str) -> "Library":
        """Validate the given tables against their declared schemas, so that jobs fail fast."""
        for table_name in table_names:
            validate_schema(
                self._stored_lines(table_name) or self.as_stored(table_name), table_name
            )
        return self

    def as_stored(self, table_name: str) -> DataFrame:
        """Read any table in the folder, inferring the schema from its files."""
        return self.spark.read.parquet(*self._paths(table_name))

    def table(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema. The book filter is pushed down to the scan."""
        return self._chosen(table_name).drop("block")

    def downloaded_files(self) -> DataFrame:
        """Validate and scan the folder's ``book_lines`` files, bypassing any line store."""
        validate_schema(self.as_stored("book_lines"), "book_lines")
        return self._scan("book_lines")

    def texts(self, table_name: str) -> DataFrame:
        """Read a table of long texts, repartitioning it if the scan has too few partitions to use all cores."""
        df = self.table(table_name)
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df
            if df.rdd.getNumPartitions() > parallelism
            else df.repartition(parallelism, df.columns[0])
        )

    def downloads(self) -> DataFrame:
        """Return the raw ``book_id, line_no, text`` rows, unordered and with duplicates from retries.

        Lines from a line store are already deduplicated, which is indicated by an extra ``block`` column.
        """
        return self._chosen("book_lines").drop("fetched_at")

    def stop_words(self, lexicon: str | None = None) -> DataFrame:
        """Return the ``word`` column of one stop list, or of all lists if ``lexicon`` is None."""
        df = self.table("stop_words")
        return (
            df if lexicon is None else df.filter(F.col("lexicon") == lexicon)
        ).select("word")

    def _chosen(self, table_name: str) -> DataFrame:
        df = self._stored_lines(table_name) or self._scan(table_name)
        if self.book_ids is not None and "book_id" in df.columns:
            df = df.filter(F.col("book_id").isin(list(self.book_ids)))
        return df

    def _stored_lines(self, table_name: str) -> DataFrame | None:
        store_path = table_name == "book_lines" and self.spark.conf.get(
            STORE_SETTING, None
        )
        return LineStore(self.spark, store_path).lines() if store_path else None

    def _scan(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            *self._paths(table_name)
        )

    def _paths(self, table_name: str) -> list[str]:
        if self.model_dir and table_name in _STORED_MODEL_TABLES:
            paths = [
                run.path(_STORED_MODEL_TABLES[table_name])
                for run in list_stored_models(self.spark, self.model_dir)
            ]
        else:
            paths = [f"{self.folder}/{table_name}.parquet"]
        for path in paths:
            if not SparkPath(self.spark, path).exists():
                raise FileNotFoundError(f"The input table {path} does not exist.")
        return paths
