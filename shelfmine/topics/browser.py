"""Build the tables that an interactive topic browser loads."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmine.topics.diagnostics import (
    relevant_terms,
    salient_terms,
    topic_weights,
    with_term_marginals,
)
from shelfmine.topics.similarity import map_topics
from shelfmine.workspace import run_concurrently, materialize

RELEVANCE_LAMBDAS = tuple(step / 10 for step in range(11))


class BrowserTables(NamedTuple):
    """The topic map, the term lists, and the expected frequency of each listed term in each topic."""

    topics: DataFrame
    salient_terms: DataFrame
    relevant_terms: DataFrame
    term_topics: DataFrame


def build_browser_tables(terms: DataFrame, documents: DataFrame) -> BrowserTables:
    """Build the browser tables for each model. Their size depends on the number of topics, not on the corpus size."""
    weighted_terms = materialize(with_term_marginals(terms, documents))
    topics, salient, relevant = run_concurrently(
        terms.sparkSession,
        lambda: materialize(map_topics(terms, topic_weights(documents))),
        lambda: materialize(salient_terms(weighted_terms)),
        lambda: materialize(relevant_terms(weighted_terms, RELEVANCE_LAMBDAS)),
    )
    displayed_terms = relevant.select("model_id", "term").union(
        salient.select("model_id", "term")
    )
    corpus_sizes = (
        documents.filter(F.col("topic") == 1)
        .groupBy("model_id")
        .agg(F.sum("doc_length").alias("words"))
    )
    joint_prob = F.col("share") * F.col("beta")
    term_topics = (
        weighted_terms.filter(F.col("beta") > 0)
        .join(displayed_terms, ["model_id", "term"], "left_semi")
        .join(corpus_sizes, "model_id")
        .withColumns(
            {
                "frequency": joint_prob * F.col("words"),
                "probability": joint_prob / F.col("marginal"),
            }
        )
    )
    columns = ["model_id", "term", "topic", "frequency", "probability"]
    return BrowserTables(topics, salient, relevant, term_topics.select(columns))


def bundle(tables: BrowserTables) -> DataFrame:
    """Return one row per model, with each table nested as a sorted array of structs."""
    result_df = None
    for name, table in tables._asdict().items():
        records = F.sort_array(
            F.collect_list(F.struct(*table.drop("model_id").columns))
        )
        nested_df = table.groupBy("model_id").agg(records.alias(name))
        result_df = (
            nested_df if result_df is None else result_df.join(nested_df, "model_id")
        )
    return result_df
