"""Read and write stop lists and emotion lexicons in their common delimited text formats."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmine.operators.screening import ValidationResult, validate_rows
from shelfmine.sources.library import SCHEMAS

# Entries are compared exactly, so whitespace, quotes and line breaks must be preserved.
_VERBATIM_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
}
_STOP_LIST_CSV_OPTIONS = _VERBATIM_CSV_OPTIONS | {"header": True}
_LEXICON_CSV_OPTIONS = _VERBATIM_CSV_OPTIONS | {"sep": "\t"}


def default_stop_words(spark: SparkSession, language: str = "english") -> DataFrame:
    """Return Spark's built-in stop list as ``word, lexicon`` rows, for users without a list of their own."""
    entries = [
        (word, language) for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    return spark.createDataFrame(entries, SCHEMAS["stop_words"])


def read_stop_list(spark: SparkSession, path: str) -> ValidationResult:
    """Read ``word,lexicon`` rows from CSV with a header. Rows without a word are rejected."""
    df = spark.read.options(**_STOP_LIST_CSV_OPTIONS).csv(
        path, SCHEMAS["stop_words"], multiLine=True
    )
    return validate_rows(df, _missing_word_reason())


def write_stop_list(stop_words_df: DataFrame, path: str) -> None:
    """Write a stop list in the format expected by `read_stop_list`."""
    stop_words_df.select("word", "lexicon").write.options(**_STOP_LIST_CSV_OPTIONS).csv(
        path
    )


def read_lexicon(spark: SparkSession, path: str) -> ValidationResult:
    """Read tab-separated ``word, sentiment, flag`` rows. A valid row has a word and a flag of 0 or 1."""
    df = spark.read.options(**_LEXICON_CSV_OPTIONS).csv(
        path, SCHEMAS["emotion_lexicon"], multiLine=True
    )
    is_invalid_flag = F.col("flag").isNull() | ~F.col("flag").isin(0, 1)
    return validate_rows(
        df, _missing_word_reason().when(is_invalid_flag, "flag is not 0 or 1")
    )


def write_lexicon(lexicon_df: DataFrame, path: str) -> None:
    """Write a lexicon in the format expected by `read_lexicon`."""
    lexicon_df.select("word", "sentiment", "flag").write.options(
        **_LEXICON_CSV_OPTIONS
    ).csv(path)


def _missing_word_reason() -> Column:
    return F.when(F.col("word").isNull() | (F.col("word") == ""), "no word")
