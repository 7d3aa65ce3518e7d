"""Toxicity scoring with a weighted lexicon, and training of that lexicon from labelled documents.

A text's density is the total weight of its matches per 100 words, and its score is the sigmoid of the density plus a
bias. Training selects terms significantly associated with toxic documents, finds exception phrases in which they are
harmless, and fits the weights jointly, so terms that merely co-occur with others get zero weight.
"""

import math
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmine.llm.arrays import iter_text_blocks
from shelfmine.llm.lexicon import Lexicon, LexiconMatcher, normalize_words
from shelfmine.llm.rows import wrap_input_row, unwrap_input_row
from shelfmine.workspace import stage

# Added to every word count so that a single match does not dominate the score of a very short text.
LENGTH_PRIOR = 50
STEM_LENGTHS = range(4, 9)
COUNTING_BLOCK_BYTES = 4 << 20

MIN_EVIDENCE = 2
MIN_ODDS_RATIO = 8.0
# Critical value of the log-likelihood ratio test at p = 0.001.
MIN_SIGNIFICANCE = 10.83
# Elastic net regularization. L1 drops uninformative terms; L2 spreads the weight across terms that tend to occur
# together.
L1_PENALTY = 0.1
L2_PENALTY = 0.05
FIT_STEPS = 2000


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and a bias, which is the log-odds for a text with no matches."""

    lexicon: Lexicon
    bias: float = -4.0


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5), ``n_matches`` and the matched ``terms``.

    Each text is scored independently and in full, using only its words and without a shuffle. Null or empty text has
    no matches and is scored from the bias alone. Duplicate rows get the same score, empty input produces empty output,
    and existing columns with these four names are overwritten.
    """

    @F.arrow_udf("density double, n_matches long, terms array<string>")
    def match_lexicon(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(model.lexicon)
        weights = model.lexicon.weights
        result_type = pa.struct(
            {
                "density": pa.float64(),
                "n_matches": pa.int64(),
                "terms": pa.list_(pa.string()),
            }
        )

        def summarize_matches(
            words: list[str], hits: list[tuple[int, str]]
        ) -> tuple[float, int, list[str]]:
            terms = [term for _, term in hits]
            return (
                sum(map(weights.get, terms)) * _rate_per_match(words),
                len(terms),
                sorted(set(terms)),
            )

        for texts in batches:
            yield pa.array(
                [summarize_matches(*matcher.search(text.as_py())) for text in texts],
                result_type,
            )

    matched = wrap_input_row(
        docs, found=match_lexicon(F.col("text").cast("string"))
    ).select("row", "found.*")
    scored = matched.withColumn(
        "score", 1 / (1 + F.exp(-model.bias - F.col("density")))
    )
    predicted = scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    return unwrap_input_row(predicted, ["score", "predicted", "n_matches", "terms"])


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Collection[str] = (),
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    At most ``max_examples`` labelled ids are sampled by hash, which bounds the size of the broadcast and of the sparse
    match table used for fitting. Every word and word prefix that is significant in the sample is a lexicon candidate.
    ``exceptions`` are phrases known to be harmless; more are learned from the data.

    Null ids, null labels, null texts and extra columns are ignored. Texts are deduplicated and never truncated. An id
    or text with conflicting labels is treated as toxic. If either class has no examples, including when the input is
    empty, the lexicon is empty and every text is scored at the smoothed base rate.
    """
    by_doc = labels.filter(F.isnotnull("doc_id") & F.col("toxic").isin(0, 1)).groupBy(
        "doc_id"
    )
    sample = (
        by_doc.agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = (
        docs.select("doc_id", "text")
        .filter(F.isnotnull("text"))
        .join(F.broadcast(sample), "doc_id")
    )
    examples = stage(
        labelled.groupBy(F.xxhash64("text").alias("example"), "text").agg(
            F.max("toxic").alias("toxic")
        )
    )
    # Reapply the limit, since duplicate doc_ids can push the row count above max_examples.
    max_hash = (
        examples.select("example")
        .orderBy("example")
        .limit(max_examples)
        .agg(F.max("example"))
        .first()[0]
    )
    examples = examples.filter(F.col("example") <= max_hash)
    n_toxic, n_clean = examples.agg(
        F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    ).first()
    if not n_toxic or not n_clean:
        return ToxicityModel(
            Lexicon({}, exceptions), math.log((n_toxic + 0.5) / (n_clean + 1))
        )

    terms = _select_predictive_terms(examples, n_toxic, n_clean)
    candidates = dict.fromkeys(terms, 1.0)
    exceptions = sorted(
        {
            *exceptions,
            *_find_exception_phrases(examples, Lexicon(candidates, exceptions)),
        }
    )
    matches = _compute_match_rates(examples, Lexicon(candidates, exceptions)).sort_by(
        [("example", "ascending")]
    )
    weights, bias = _fit_weights(matches, len(terms), n_toxic, n_clean)
    return ToxicityModel(
        Lexicon({t: w for t, w in zip(terms, weights.tolist()) if w > 0}, exceptions),
        bias,
    )


def _rate_per_match(words: list[str]) -> float:
    return 100 / (len(words) + LENGTH_PRIOR)


def _select_predictive_terms(
    examples: DataFrame, n_toxic: int, n_clean: int
) -> list[str]:
    """Return the words and prefixes significantly associated with toxicity, by Dunning's log-likelihood ratio."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"], COUNTING_BLOCK_BYTES):
                doc_freq, toxic_doc_freq = Counter(), Counter()
                for row in batch[block].to_pylist():
                    words = set(normalize_words(row["text"]))
                    terms = words.union(
                        *(
                            {f"{word[:n]}*" for word in words if len(word) >= n}
                            for n in STEM_LENGTHS
                        )
                    )
                    doc_freq.update(terms)
                    toxic_doc_freq.update(terms if row["toxic"] else ())
                if doc_freq:
                    toxic = [toxic_doc_freq.get(term, 0) for term in doc_freq]
                    yield pa.record_batch(
                        {
                            "term": list(doc_freq),
                            "total": list(doc_freq.values()),
                            "toxic": toxic,
                        }
                    )

    partial_counts = examples.select("text", "toxic").mapInArrow(
        count_terms, "term string, total long, toxic long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("total").alias("total"), F.sum("toxic").alias("toxic")
    )
    toxic = F.col("toxic")
    clean = F.col("total") - F.col("toxic")
    alt_log_likelihood = _log_likelihood(toxic, clean) + _log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    significance = 2 * (
        alt_log_likelihood - _log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    is_predictive = (toxic >= MIN_EVIDENCE) & (
        toxic * n_clean >= MIN_ODDS_RATIO * clean * n_toxic
    )
    ranked = counts.filter(is_predictive & (significance >= MIN_SIGNIFICANCE)).orderBy(
        significance.desc(), "term"
    )
    selected = ranked.select("term", "toxic").collect()
    # Keep a prefix only if it occurs in more toxic documents than each more specific term it covers.
    redundant = {
        (f"{term[:n]}*", toxic)
        for term, toxic in selected
        for n in STEM_LENGTHS
        if f"{term[:n]}*" != term
    }
    return [term for term, toxic in selected if (term, toxic) not in redundant]


def _log_likelihood(toxic: Column, clean: Column) -> Column:
    """Return the log-likelihood of the toxic and clean document counts under their observed proportions."""
    return sum(
        F.when(n > 0, n * F.log(n / (toxic + clean))).otherwise(0.0)
        for n in (toxic, clean)
    )


def _find_exception_phrases(examples: DataFrame, lexicon: Lexicon) -> list[str]:
    """Return bigrams around matched words that occur only in clean documents, more often than expected by chance."""

    @F.arrow_udf("array<struct<word string, phrase string>>")
    def extract_contexts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)

        def get_match_ngrams(
            words: list[str], hits: list[tuple[int, str]]
        ) -> list[tuple[str, str]]:
            spans = [
                (pos, start, end)
                for pos, _ in hits
                for start, end in ((-1, 1), (0, 1), (0, 2))
            ]
            return list(
                {
                    (words[pos], " ".join(words[max(pos + start, 0) : pos + end]))
                    for pos, start, end in spans
                }
            )

        result_type = pa.list_(pa.struct({"word": pa.string(), "phrase": pa.string()}))
        for texts in batches:
            yield pa.array(
                [get_match_ngrams(*matcher.search(text.as_py())) for text in texts],
                result_type,
            )

    contexts = examples.select("toxic", F.inline_outer(extract_contexts("text")))
    counts = stage(
        contexts.groupBy("word", "phrase").agg(
            F.count("*").alias("n"), F.avg("toxic").alias("share")
        )
    )
    unigrams = counts.filter("word = phrase").select(
        "word", F.col("share").alias("word_share")
    )
    p_value = F.pow(1 - F.col("word_share"), F.col("n"))
    harmless = (
        counts.filter("share = 0")
        .join(unigrams, "word")
        .filter(p_value < math.exp(-MIN_SIGNIFICANCE / 2))
    )
    return [row.phrase for row in harmless.select("phrase").collect()]


def _compute_match_rates(examples: DataFrame, lexicon: Lexicon) -> pa.Table:
    """Return ``example, toxic, term, rate`` for each term in each example, where ``term`` is its lexicon index."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(lexicon)
        term_index = {term: index for index, term in enumerate(lexicon.weights)}
        schema = pa.schema(
            {
                "example": pa.int64(),
                "toxic": pa.int8(),
                "term": pa.int32(),
                "rate": pa.float32(),
            }
        )
        for batch in batches:
            records = []
            for example, text, toxic in zip(
                batch["example"].to_pylist(), batch["text"], batch["toxic"].to_pylist()
            ):
                words, hits = matcher.search(text.as_py())
                counts = Counter(term_index[term] for _, term in hits)
                records += [
                    (example, toxic, term, n * _rate_per_match(words))
                    for term, n in counts.items()
                ]
            yield pa.RecordBatch.from_struct_array(pa.array(records, pa.struct(schema)))

    return examples.mapInArrow(
        match_partition, "example long, toxic byte, term int, rate float"
    ).toArrow()


def _fit_weights(
    matches: pa.Table, n_terms: int, n_toxic: int, n_clean: int
) -> tuple[np.ndarray, float]:
    """Fit an elastic net logistic regression with non-negative weights by accelerated projected gradient descent."""
    _, first_idx, row = np.unique(
        matches["example"].to_numpy(), return_index=True, return_inverse=True
    )
    term, rate, toxic = (matches[name].to_numpy() for name in ("term", "rate", "toxic"))
    # Examples with no matches are aggregated into a final row, with a pseudocount of 0.5 per class to keep the bias
    # finite.
    counts = np.append(np.ones(len(first_idx)), n_toxic + n_clean - len(first_idx) + 1)
    positives = np.append(toxic[first_idx], n_toxic - int(toxic[first_idx].sum()) + 0.5)
    # Model the bias as a final feature that is 1 in every row.
    all_rows = np.arange(len(counts))
    row = np.append(row, all_rows)
    term = np.append(term, np.full_like(all_rows, n_terms))
    rate = np.append(rate, np.ones(len(all_rows)))
    l_mask = np.append(np.ones(n_terms), 0)
    lower_bound = np.append(np.zeros(n_terms), -np.inf)
    curvature = (
        np.bincount(term, rate * (counts * np.bincount(row, rate))[row]) / 4
        + L2_PENALTY
    )

    weights = lookahead = np.zeros(n_terms + 1)
    for step in range(FIT_STEPS):
        expected = (
            counts * (1 + np.tanh(np.bincount(row, rate * lookahead[term]) / 2)) / 2
        )
        grad = np.bincount(term, rate * (expected - positives)[row]) + l_mask * (
            L1_PENALTY + L2_PENALTY * lookahead
        )
        weights, prev_weights = (
            np.maximum(lookahead - grad / curvature, lower_bound),
            weights,
        )
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights[:-1], float(weights[-1])
