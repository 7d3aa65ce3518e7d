"""Diagnostics for fitted or imported topic models. Every function supports multiple models at once.

``terms`` has the columns ``model_id, topic, term, beta`` and ``documents`` has ``model_id, document, topic,
gamma, doc_length``. Both have a row for every topic, and topics are numbered consecutively from 1.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmine.functions.numeric import collect_ordered_list, relative_entropy
from shelfmine.operators.ranking import desc_rounded, limit_per_group, top_n_with_ties
from shelfmine.operators.sentiment import tag_sentiment, word_labels
from shelfmine.operators.skew import salted_join
from shelfmine.workspace import materialize

TOPIC_KEY = ["model_id", "topic"]
NUM_DISPLAY_TERMS = 30


def topic_weights(documents: DataFrame) -> DataFrame:
    """Return ``model_id, topic, share``: each topic's share of the model's tokens."""
    share = F.sum(F.col("doc_length") * F.col("gamma")) / F.sum("doc_length")
    return documents.groupBy(*TOPIC_KEY).agg(share.alias("share"))


def summarize_topics(
    terms: DataFrame, documents: DataFrame, n: int, separator: str = ", "
) -> DataFrame:
    """Return ``model_id, topic, share, top_terms``: each topic's mean document proportion and top ``n`` terms."""
    top_terms = limit_per_group(terms, [F.desc("beta"), "term"], n, by=TOPIC_KEY)
    labels = top_terms.groupBy(*TOPIC_KEY).agg(
        F.array_join(collect_ordered_list("term", by="place"), separator).alias(
            "top_terms"
        )
    )
    return (
        documents.groupBy(*TOPIC_KEY)
        .agg(F.avg("gamma").alias("share"))
        .join(labels, TOPIC_KEY)
    )


def with_term_marginals(terms: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each topic's ``share`` of all tokens and each term's ``marginal`` probability to ``terms``."""
    weighted_terms = salted_join(terms, topic_weights(documents), TOPIC_KEY, ["term"])
    marginal = F.sum(F.col("share") * F.col("beta")).over(
        Window.partitionBy("model_id", "term")
    )
    return weighted_terms.withColumn("marginal", marginal)


def relevant_terms(
    weighted_terms: DataFrame,
    lambdas: Sequence[float] = (0.6,),
    n: int = NUM_DISPLAY_TERMS,
) -> DataFrame:
    """Return the ``n`` most relevant terms per topic and lambda, stored as ``blend`` (Sievert and Shirley 2014).

    Takes the output of `with_term_marginals`. Lambda 1 ranks by in-topic probability, 0 by ``lift`` over the corpus.
    """
    lambda_ = F.col("blend")
    lift = F.col("beta") / F.col("marginal")
    scored = (
        weighted_terms.filter(F.col("beta") > 0)
        .withColumn("blend", F.explode(F.lit(list(lambdas))))
        .withColumns(
            {
                "relevance": lambda_ * F.ln("beta") + (1 - lambda_) * F.ln(lift),
                "lift": lift,
            }
        )
    )
    top_terms = limit_per_group(
        scored,
        [desc_rounded("relevance", decimals=6), "term"],
        n,
        by=[*TOPIC_KEY, "blend"],
    )
    return top_terms.select(
        *TOPIC_KEY, "blend", "place", "term", "relevance", "beta", "lift"
    )


def salient_terms(weighted_terms: DataFrame, n: int = NUM_DISPLAY_TERMS) -> DataFrame:
    """Return each model's ``n`` most salient terms (Chuang et al. 2012), given the output of `with_term_marginals`."""
    topic_given_term = F.try_divide(
        "beta", F.sum("beta").over(Window.partitionBy("model_id", "term"))
    )
    saliency = F.max("marginal") * F.sum(
        relative_entropy(F.col("given_term"), F.col("share"))
    )
    scored = (
        weighted_terms.withColumn("given_term", topic_given_term)
        .dropna(subset="given_term")
        .groupBy("model_id", "term")
        .agg(saliency.alias("saliency"))
    )
    top_terms = limit_per_group(
        scored, [desc_rounded("saliency", decimals=9), "term"], n, by=["model_id"]
    )
    return top_terms.select("model_id", "place", "term", "saliency")


def top_documents(documents: DataFrame, n: int) -> DataFrame:
    """Return each topic's top ``n`` documents with ties, a dominant-topic flag (``leads``) and its per-topic count."""
    gamma_window = Window.partitionBy("model_id", "document").orderBy(
        F.desc("gamma"), "topic"
    )
    flagged = documents.withColumn("leads", F.row_number().over(gamma_window) == 1)
    dominant_counts = materialize(
        flagged.groupBy(*TOPIC_KEY).agg(F.count_if("leads").alias("led_documents"))
    )
    top_docs = salted_join(
        top_n_with_ties(flagged, "gamma", n, by=TOPIC_KEY),
        dominant_counts,
        TOPIC_KEY,
        ["document"],
    )
    return top_docs.select(*TOPIC_KEY, "document", "gamma", "leads", "led_documents")


def keyword_topic_probabilities(
    terms: DataFrame, documents: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Return ``model_id, term, topic, probability, place``: P(topic | keyword) and the keyword's rank in the topic."""
    joint_prob = F.col("share") * F.col("beta")
    keyword_probs = (
        terms.filter(F.col("term").isin(*keywords))
        .join(topic_weights(documents), TOPIC_KEY)
        .withColumn(
            "probability",
            F.try_divide(
                joint_prob,
                F.sum(joint_prob).over(Window.partitionBy("model_id", "term")),
            ),
        )
        .dropna(subset="probability")
    )
    # Compute the rank by counting terms with a higher beta, which avoids sorting each topic.
    topic_keywords = keyword_probs.groupBy(*TOPIC_KEY).agg(
        F.collect_list(F.struct("term", "probability", "beta")).alias("keywords")
    )
    term_keyword_pairs = salted_join(
        terms, topic_keywords, TOPIC_KEY, ["term"]
    ).withColumn("keyword", F.explode("keywords"))
    rank = (F.count_if(F.col("beta") > F.col("keyword.beta")) + 1).cast("int")
    return term_keyword_pairs.groupBy("model_id", "keyword.term", "topic").agg(
        F.max("keyword.probability").alias("probability"), rank.alias("place")
    )


def topic_emotions(terms: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return ``model_id, topic, sentiment, weight``: each topic's probability mass for each sentiment label."""
    tagged = tag_sentiment(
        terms.withColumnRenamed("term", "word"), word_labels(lexicon)
    )
    zero_weights = (
        terms.select(*TOPIC_KEY)
        .distinct()
        .withColumn("labels", lexicon.agg(F.collect_set("sentiment")).scalar())
        .select(
            *TOPIC_KEY, F.explode("labels").alias("sentiment"), F.lit(0.0).alias("beta")
        )
    )
    return (
        tagged.select(zero_weights.columns)
        .union(zero_weights)
        .groupBy(*TOPIC_KEY, "sentiment")
        .agg(F.sum("beta").alias("weight"))
    )
