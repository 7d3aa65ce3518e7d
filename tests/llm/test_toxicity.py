"""Test lexicon matching on hand-written cases and training by held-out accuracy. The obfuscated insults are synthetic."""

import math
import random
import unicodedata
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmine.llm import queries, toxicity
from shelfmine.llm.lexicon import (
    CAPITAL_HOMOGLYPHS,
    SMALL_HOMOGLYPHS,
    Lexicon,
    LexiconMatcher,
    normalize_words,
)
from shelfmine.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    random_text,
    add_conflicting_columns,
)
from tests.support import make_df, collect_rows, fetch_sql_rows

LEXICON = Lexicon(
    {"dolt": 3.0, "sour toad": 2.0, "oaf*": 1.0},
    exceptions=["dolt of thunder", "oafish charm"],
)
LABEL_SCHEMA = "doc_id long, toxic int"


def reference_normalize(text, last_signs=False):
    """Split text into normalized words in a single character-by-character pass."""
    leet_map = dict(zip("01345789@$!|l", "oieastbgasiii"))
    words = []
    symbols = ""
    in_word = False
    invisible_chars = "\xad\u200b\u200c\u200d\u2060\ufeff"
    visible_chars = (
        char
        for char in unicodedata.normalize("NFKC", text or "")
        if char not in invisible_chars
    )
    for char in (
        "".join(visible_chars)
        .translate(CAPITAL_HOMOGLYPHS)
        .casefold()
        .translate(SMALL_HOMOGLYPHS)
        + " "
    ):
        if char in "@$!|":
            symbols += char
            continue
        if in_word and char.isalnum() and len(symbols) <= 2:
            words[-1] += symbols + char
        else:
            if in_word and last_signs:
                words[-1] += symbols[: len(symbols) - len(symbols.lstrip("@$"))][:2]
            if char.isalnum():
                words.append(symbols[-1:].strip("!|") + char)
        symbols, in_word = "", char.isalnum()
    return [
        word if word.isdigit() else "".join(leet_map.get(char, char) for char in word)
        for word in words
    ]


def reference_scores(texts, model):
    """Yield each text's score by looking up every word. The lexicon's terms must be single words or prefixes."""
    weights = model.lexicon.weights
    exceptions = {tuple(phrase.split()) for phrase in model.lexicon.exceptions}
    for text in texts:
        hits = {
            (position, term)
            for words in (
                reference_normalize(text),
                reference_normalize(text, last_signs=True),
            )
            for position, word in enumerate(words)
            for term in weights.keys() & expand_with_prefixes([word])
            if not exceptions
            & {
                (word,),
                tuple(words[position : position + 2]),
                tuple(words[max(position - 1, 0) : position + 1]),
            }
        }
        density = (
            100
            * sum(weights[term] for _, term in hits)
            / (len(reference_normalize(text)) + 50)
        )
        yield 1 / (1 + math.exp(-model.bias - density))


def expand_with_prefixes(words):
    return {
        *words,
        *(
            f"{word[:length]}*"
            for word in words
            for length in range(4, min(len(word), 8) + 1)
        ),
    }


def reference_significant_terms(examples):
    """Return the terms that pass the likelihood-ratio test, excluding prefixes made redundant by a longer term."""
    class_sizes = Counter(toxic for _, toxic in examples)
    significant_terms = {}
    counts = Counter(
        (term, toxic)
        for text, toxic in examples
        for term in expand_with_prefixes(reference_normalize(text))
    )
    for term in {term for term, _ in counts}:
        contingency = [
            [counts[term, toxic] for toxic in (0, 1)],
            [class_sizes[toxic] - counts[term, toxic] for toxic in (0, 1)],
        ]
        cells = [
            (n, sum(row) * class_sizes[toxic] / class_sizes.total())
            for row in contingency
            for toxic, n in enumerate(row)
            if n
        ]
        (n_clean, n_toxic), g_statistic = contingency[0], 2 * sum(
            n * math.log(n / expected) for n, expected in cells
        )
        if (
            n_toxic >= 2
            and n_toxic * class_sizes[0] >= 8 * n_clean * class_sizes[1]
            and g_statistic >= 10.83
        ):
            significant_terms[term] = n_toxic
    redundant = {
        (prefix, n)
        for term, n in significant_terms.items()
        for prefix in expand_with_prefixes([term.rstrip("*")]) - {term, term[:-1]}
    }
    return {term for term, n in significant_terms.items() if (term, n) not in redundant}


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("aL1٣ß_ @$!|.ＡО\u200b", max_size=12), st.booleans())
def test_normalization_matches_reference(text, last_signs):
    assert normalize_words(text, last_signs) == reference_normalize(text, last_signs)


@pytest.mark.parametrize(
    "text, terms",
    [
        ("You DOLT!!! dolt, dolt$$$", ["dolt"] * 3),
        (
            "d0lt do1t d\N{CYRILLIC SMALL LETTER O}lt DOL\N{GREEK CAPITAL LETTER TAU} ｄｏｌｔ do\N{ZERO WIDTH SPACE}lt",
            ["dolt"] * 6,
        ),
        ("$0ur\n  t0@d", ["sour toad"]),
        ("oaf oafs loaf dolts sour toads dólt", ["oaf*", "oaf*"]),
        ("a d0lt of thunder, with oafish charm, you oafish dolt", ["oaf*", "dolt"]),
    ],
)
def test_matcher_finds_expected_terms(text, terms):
    assert [term for _, term in LexiconMatcher(LEXICON).search(text)[1]] == terms


def test_trailing_symbols_match_as_letters_or_punctuation():
    matcher = LexiconMatcher(Lexicon({"cra$$": 1.0, "dolt": 1.0, "hyena": 1.0}))
    _, hits = matcher.search("crass cra$$! dolt$ hyen@ cra 5$")
    assert hits == [(0, "cra$$"), (1, "cra$$"), (2, "dolt"), (3, "hyena")]


def test_normalization_preserves_numeric_tokens():
    assert normalize_words("room 5318 l33t") == ["room", "5318", "ieet"]


PHRASES = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    " ".join
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.sets(PHRASES), st.sets(PHRASES), st.lists(st.sampled_from(["a", "b", "ab"])))
def test_hits_match_brute_force_search(terms, exceptions, words):
    def find_spans(phrases):
        all_spans = [
            (start, end)
            for start in range(len(words))
            for end in range(start + 1, len(words) + 1)
        ]
        return [
            (start, end)
            for start, end in all_spans
            if " ".join(words[start:end]) in phrases
        ]

    expected_spans = [
        (a, b)
        for a, b in find_spans(terms)
        if not any(start <= a and b <= end for start, end in find_spans(exceptions))
    ]
    hits = LexiconMatcher(Lexicon(dict.fromkeys(terms, 1.0), exceptions)).hits(words)
    assert sorted(hits) == sorted(
        (start, " ".join(words[start:end])) for start, end in expected_spans
    )


def test_scores_are_normalized_by_length(spark):
    docs_with_terms = [
        (100, f"dolt oaf {random_text(1, 48)}"),
        (101, f"dolt {random_text(1, 49)}"),
        (102, f"{random_text(1, 19_948)} dolt oaf"),
    ]
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_DOCS + docs_with_terms), "score", "density"
    )
    scored_df = score_toxicity(docs, ToxicityModel(LEXICON, bias=-4))
    assert scored_df.columns == [*docs.columns, "predicted", "n_matches", "terms"]
    rows = scored_df.collect()
    assert len(rows) == len(EDGE_CASE_DOCS) + 3 and {row.density for row in rows} == {
        "mine"
    }
    expected = {
        100: (4, ["dolt", "oaf*"]),
        101: (3, ["dolt"]),
        102: (0.02, ["dolt", "oaf*"]),
    }
    for row in rows:
        density, terms = expected.get(row.doc_id, (0, []))
        assert row.score == pytest.approx(1 / (1 + math.exp(4 - density)))
        assert (row.predicted, row.terms) == (row.doc_id == 100, terms)


def test_training_learns_injected_terms_and_exception_phrase(spark):
    rng, rows, labels = random.Random(2), [], []
    for doc_id in range(600):
        toxic = doc_id % 4 == 0
        benign_phrases = ["wazzock cheese"] * (doc_id % 50 == 1)
        injected_phrases = (
            rng.choices(["wazzock", "w4zzock", "zonkwit"], k=3)
            if toxic
            else benign_phrases
        )
        suffixes = [
            f"{phrase} {random_text(rng.random(), 9)}" for phrase in injected_phrases
        ]
        rows.append((doc_id, " ".join([random_text(doc_id, 60), *suffixes])))
        labels.append((doc_id, int(toxic)))
    edge_case_labels = [(None, 1), (1, None), (2, 7), (4, 0), (4, 1), (9999, 1)]
    docs = add_conflicting_columns(
        documents(spark, [*rows, rows[0], (8, None), (None, "zonkwit")]), "toxic"
    )
    model = learn_toxicity(
        docs, make_df(spark, LABEL_SCHEMA, labels[:500] + edge_case_labels)
    )
    assert model.lexicon.exceptions == ["wazzock cheese"]
    assert {
        term[:4] for term, weight in model.lexicon.weights.items() if weight > 0.1
    } == {"wazz", "zonk"}
    assert (
        collect_rows(
            score_toxicity(documents(spark, rows[500:]), model), "doc_id", "predicted"
        )
        == labels[500:]
    )


def test_training_does_not_truncate_large_lexicon_or_long_text(spark):
    insults = [
        f"{a}{b}{c}"
        for a in "qvwxz"
        for b in "bcdfghjkmnpqrstv"
        for c in "bcdfghjkmnpqrstv"
    ]
    texts = [
        " ".join(insults[offset::4]) + f" copy{copy}"
        for offset in range(4)
        for copy in range(2)
    ]
    texts[0] = f"{random_text(0, 50_000)} {texts[0]}"
    examples = [(text, 1) for text in texts] + [
        (random_text(seed, 20), 0) for seed in range(200)
    ]
    selected_terms = toxicity._select_predictive_terms(
        make_df(spark, "text string, toxic int", examples), 8, 200
    )
    assert set(insults) <= set(selected_terms) == reference_significant_terms(examples)

    # Repeat each insult so that its signal is strong enough to get a nonzero weight.
    examples = [
        (f"{insults[i % 1280]} " * (30 + i // 1280), 1) for i in range(1280 * 5)
    ]
    examples += [(f"calm {i}", 0) for i in range(15_000)]
    labeled_df = make_df(
        spark,
        "doc_id long, text string, toxic int",
        [(doc_id, *row) for doc_id, row in enumerate(examples)],
    )
    assert (
        set(learn_toxicity(labeled_df, labeled_df).lexicon.weights) == set(insults)
        and len(insults) == 1280
    )


def test_empty_or_uninformative_training_data(spark):
    empty_model = ToxicityModel(Lexicon({}), math.log(0.5))
    assert (
        learn_toxicity(documents(spark, []), make_df(spark, LABEL_SCHEMA, [(1, 1)]))
        == empty_model
    )
    docs = documents(spark, [(1, "calm"), (2, "loud"), (3, "")])
    assert learn_toxicity(docs, make_df(spark, LABEL_SCHEMA, [])).lexicon.weights == {}
    model = learn_toxicity(docs, make_df(spark, LABEL_SCHEMA, [(1, 0), (2, 1), (3, 0)]))
    assert [
        row.score for row in score_toxicity(docs, model).collect()
    ] == pytest.approx([1.5 / 4] * 3)
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_sample_scores_and_held_out_accuracy(spark, larger_sample_dir, monkeypatch):
    models = []
    monkeypatch.setattr(
        queries,
        "learn_toxicity",
        lambda *args: models.append(learn_toxicity(*args)) or models[0],
    )
    rows = sorted(queries.toxicity_scores(spark, larger_sample_dir).collect())
    labels = dict(fetch_sql_rows(larger_sample_dir, "SELECT doc_id, toxic FROM labels"))
    texts = dict(
        fetch_sql_rows(larger_sample_dir, "SELECT doc_id, text FROM documents")
    )
    assert [row.score for row in rows] == pytest.approx(
        list(reference_scores(texts.values(), models[0]))
    )
    training_examples = {
        (texts[row.doc_id], labels[row.doc_id])
        for row in rows
        if not row.held_out and row.doc_id in labels
    }
    assert set(models[0].lexicon.weights) <= reference_significant_terms(
        training_examples
    )

    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    outcomes = [(labels[row.doc_id], row.predicted) for row in held_out_rows]
    assert outcomes.count((0, 1)) <= 0.03 * len(outcomes)
    assert outcomes.count((1, 1)) > outcomes.count((1, 0))
