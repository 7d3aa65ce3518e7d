"""Word-level analysis: tokenization, frequencies and TF-IDF weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmine import corpora, study
from shelfmine.functions.words import unicode_words
from shelfmine.operators.catalog import books_titled
from shelfmine.operators.chapters import CHAPTER_KEY, HEADING_PATTERN, chunk_words
from shelfmine.operators.columns import unite_columns
from shelfmine.operators.files import split_file_chapters
from shelfmine.operators.frequency import (
    with_frequency_ratio,
    count_rows,
    count_words,
    find_proper_nouns,
    tf_idf,
    with_proportions,
)
from shelfmine.operators.lines import join_book_metadata
from shelfmine.operators.ranking import (
    desc_rounded,
    limit_per_group,
    with_global_row_number,
)
from shelfmine.operators.segmentation import tokenize_by_dictionary
from shelfmine.operators.skew import repartition_by_size
from shelfmine.operators.tokens import remove_stop_words, stem_words, tokenize_words
from shelfmine.sources.library import BookIds, Library, CustomStopWords
from shelfmine.workspace import materialize

WORDS_PER_CHUNK = 1000


def word_tokens(
    spark: SparkSession, input_dir: str, book_ids: BookIds = None
) -> DataFrame:
    """Tokenize each line into lowercase words with their positions in the line."""
    library = Library(spark, input_dir, book_ids)
    return tokenize_words(corpora.get_all_lines(library))


def unspaced_script_tokens(
    spark: SparkSession, input_dir: str, book_ids: BookIds = None
) -> DataFrame:
    """Tokenize each line on Unicode word boundaries, which also segments scripts written without spaces."""
    library = Library(spark, input_dir, book_ids)
    return tokenize_words(corpora.get_all_lines(library), unicode_words)


def dictionary_word_tokens(
    spark: SparkSession, input_dir: str, book_ids: BookIds = None
) -> DataFrame:
    """Tokenize each line, segmenting text without spaces into the most probable dictionary words."""
    library = Library(spark, input_dir, book_ids)
    return tokenize_by_dictionary(
        corpora.get_all_lines(library), library.table("unspaced_words")
    )


def stemmed_tokens(
    spark: SparkSession,
    input_dir: str,
    book_ids: BookIds = None,
    heading: str = HEADING_PATTERN,
) -> DataFrame:
    """Return each content word in the chapters with its Porter stem."""
    library = Library(spark, input_dir, book_ids, heading)
    tokens = remove_stop_words(
        tokenize_words(corpora.chapters(library)),
        library.stop_words(),
        study.ARCHAIC_PRONOUNS,
    )
    return stem_words(tokens).select(
        "book_id", "line_no", "pos", "chapter", "word", "stem"
    )


def stemmed_title_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each content word in the reading-list books with its book title and Porter stem."""
    library = Library(spark, input_dir)
    return stem_words(
        remove_stop_words(
            tokenize_words(corpora.get_selected_lines(library)), library.stop_words()
        )
    )


def stemmed_file_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each content word in the raw files with its position in the file and its Porter stem."""
    library = Library(spark, input_dir)
    tokens = tokenize_words(library.texts("book_files").select("doc_id", "text"))
    return stem_words(remove_stop_words(tokens, library.stop_words()))


def word_counts(
    spark: SparkSession,
    input_dir: str,
    book_ids: BookIds = None,
    heading: str = HEADING_PATTERN,
    own: CustomStopWords = CustomStopWords(),
) -> DataFrame:
    """Return the count, proportion and frequency rank of each content word across all chapters."""
    library = Library(spark, input_dir, book_ids, heading, own=own)
    ranked_words = with_global_row_number(
        corpora.chapter_words(library), [F.desc("n"), "word"], "place", start=1
    )
    return with_proportions(ranked_words).select("word", "n", "proportion", "place")


def chapter_word_counts(
    spark: SparkSession,
    input_dir: str,
    book_ids: BookIds = None,
    heading: str = HEADING_PATTERN,
    own: CustomStopWords = CustomStopWords(),
) -> DataFrame:
    """Count content words per chapter."""
    library = Library(spark, input_dir, book_ids, heading, own=own)
    return unite_columns(
        corpora.chapter_words(library, CHAPTER_KEY), "document", CHAPTER_KEY
    )


def novel_chapter_word_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count content words per chapter of the raw novel files, matching headings case-insensitively."""
    library = Library(spark, input_dir)
    chapters = split_file_chapters(library.texts("book_files"))
    return corpora.count_content_words(
        library, chapters, ["doc_id", "chapter"], study.FILE_NOISE_WORDS
    )


def chunk_word_counts(
    spark: SparkSession, input_dir: str, book_ids: BookIds = None
) -> DataFrame:
    """Count content words per 1,000-word chunk, giving evenly sized documents even for books without headings."""
    library = Library(spark, input_dir, book_ids)
    counts = count_rows(
        chunk_words(library.downloads(), WORDS_PER_CHUNK), "book_id", "chunk", "word"
    )
    return remove_stop_words(counts, library.stop_words())


def chapter_word_tf_idf(
    spark: SparkSession,
    input_dir: str,
    book_ids: BookIds = None,
    heading: str = HEADING_PATTERN,
    own: CustomStopWords = CustomStopWords(),
) -> DataFrame:
    """Compute TF-IDF for the words in each chapter, treating each book as a separate corpus."""
    library = Library(spark, input_dir, book_ids, heading, own=own)
    counts = materialize(corpora.chapter_words(library, CHAPTER_KEY))
    return tf_idf(counts, "chapter", "word", within=["book_id"])


def document_keywords(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's top five words by TF-IDF, treating each language as a separate corpus."""
    counts = count_words(
        repartition_by_size(Library(spark, input_dir).table("documents"), ["doc_id"]),
        ["lang", "doc_id"],
    )
    scored_words = tf_idf(
        materialize(counts), "doc_id", "word", within=["lang"], mostly_common=True
    )
    top_words = limit_per_group(
        scored_words,
        [desc_rounded("tf_idf", decimals=9), "word"],
        study.TOP_WORDS,
        by=["doc_id"],
    )
    return top_words.select("doc_id", "place", "word", "n", "tf_idf")


def name_stop_candidates(
    spark: SparkSession, input_dir: str, book_ids: BookIds = None
) -> DataFrame:
    """Find frequent names and other proper nouns as candidates for each book's custom stop list."""
    library = Library(spark, input_dir, book_ids)
    return remove_stop_words(
        find_proper_nouns(corpora.get_all_lines(library)), library.stop_words()
    )


def listed_word_contrast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare word frequencies between the books on the reading list and the rest of the library."""
    library = Library(spark, input_dir)
    listed_books = books_titled(
        library.table("book_catalog"), library.table("reading_list")
    )
    lines = join_book_metadata(
        library.downloads(), listed_books.withColumn("listed", F.lit(True)), "left"
    )
    counts = (
        tokenize_words(lines)
        .groupBy("word")
        .agg(
            F.count("listed").alias("n_listed"),
            F.count_if(F.col("listed").isNull()).alias("n_rest"),
        )
    )
    return with_frequency_ratio(
        remove_stop_words(counts, library.stop_words()), "n_listed", "n_rest"
    )
