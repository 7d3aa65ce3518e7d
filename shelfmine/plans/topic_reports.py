"""Reports on topic models and sampler logs.

By default, each report covers all imported models in the input. Pass the output directory of a model fit as
``model_dir`` to report on the model stored there instead.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfmine import corpora, study
from shelfmine.operators.chapters import CHAPTER_KEY, HEADING_PATTERN
from shelfmine.operators.charts import top_bars_per_panel
from shelfmine.operators.tokens import tokenize_words
from shelfmine.sources.library import Library
from shelfmine.sources.results import new_run
from shelfmine.topics import diagnostics, similarity
from shelfmine.topics.browser import build_browser_tables, bundle
from shelfmine.topics.coherence import score_topic_quality
from shelfmine.topics.diagnostics import TOPIC_KEY
from shelfmine.topics.selection import score_curve, score_topic_counts
from shelfmine.workspace import stage

TOP_DOCUMENTS = 5


def top_topic_terms(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each topic's five most probable terms, including ties, with axis positions for a faceted bar chart."""
    terms = Library(spark, input_dir, model_dir=model_dir).table("model_terms")
    return top_bars_per_panel(terms, "term", "beta", study.TOP_WORDS, panel=TOPIC_KEY)


def topic_summary(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each topic's mean proportion across documents and its top five terms."""
    return diagnostics.summarize_topics(
        *_load_model_tables(spark, input_dir, model_dir), study.TOP_WORDS
    )


def term_relevance(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each topic's top 30 terms by relevance, a weighted sum of log probability and log lift."""
    weighted_terms = diagnostics.with_term_marginals(
        *_load_model_tables(spark, input_dir, model_dir)
    )
    return diagnostics.relevant_terms(weighted_terms).drop("blend", "beta")


def term_saliency(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each model's top 30 terms by saliency, which measures how well a term distinguishes topics."""
    return diagnostics.salient_terms(
        diagnostics.with_term_marginals(
            *_load_model_tables(spark, input_dir, model_dir)
        )
    )


def topic_distances(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the pairwise Jensen-Shannon divergence of each model's topics, with their token shares."""
    terms, documents = _load_model_tables(spark, input_dir, model_dir)
    return similarity.with_both_topics(
        similarity.divergences(terms), diagnostics.topic_weights(documents)
    )


def topic_coherence(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    heading: str = HEADING_PATTERN,
) -> DataFrame:
    """Score each topic's top 10 terms for coherence (chapter-level co-occurrence) and exclusivity."""
    library = Library(spark, input_dir, heading=heading, model_dir=model_dir)
    words = (
        tokenize_words(corpora.chapters(library))
        .select(*CHAPTER_KEY, "word")
        .distinct()
    )
    return score_topic_quality(
        library.table("model_terms"),
        stage(words.withColumnRenamed("word", "term")),
        CHAPTER_KEY,
    )


def topic_map(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each topic's token share and 2D coordinates that place a model's similar topics close together."""
    terms, documents = _load_model_tables(spark, input_dir, model_dir)
    return similarity.map_topics(terms, diagnostics.topic_weights(documents))


def topic_correlations(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the pairwise correlation of topic proportions across documents."""
    documents = Library(spark, input_dir, model_dir=model_dir).table("model_documents")
    return similarity.correlations(documents)


def topic_top_documents(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each topic's five most representative documents, including ties, to help interpret the topic."""
    documents = Library(spark, input_dir, model_dir=model_dir).table("model_documents")
    return diagnostics.top_documents(documents, TOP_DOCUMENTS)


def keyword_topics(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each study keyword's probability distribution over the topics of each model."""
    return diagnostics.keyword_topic_probabilities(
        *_load_model_tables(spark, input_dir, model_dir), study.KEYWORDS
    )


def topic_emotion_profile(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Sum each topic's term probabilities by emotion label."""
    library = Library(spark, input_dir, model_dir=model_dir)
    return diagnostics.topic_emotions(
        library.table("model_terms"), library.table("emotion_lexicon")
    )


def topic_count_curve(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each topic count from the sampler logs, min-max scaling the scores and flagging the best per sweep."""
    samples = (
        Library(spark, input_dir, model_dir=model_dir).table("sweep_samples").distinct()
    )
    return score_curve(score_topic_counts(samples, ["sweep_id"]), ["sweep_id"])


def topic_browser_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write each model's browser bundle as JSON under ``bundles``, and return relevant terms with topic coordinates."""
    tables = build_browser_tables(*_load_model_tables(spark, input_dir, model_dir))
    with new_run(spark, output_dir) as results:
        bundle(tables).write.partitionBy("model_id").json(results.path("bundles"))
    return tables.relevant_terms.join(tables.topics, TOPIC_KEY)


def _load_model_tables(
    spark: SparkSession, input_dir: str, model_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    library = Library(spark, input_dir, model_dir=model_dir)
    return library.table("model_terms"), library.table("model_documents")
