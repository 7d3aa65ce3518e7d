import random
import string
from collections import Counter

import pytest
import regex

from shelfmine.corpora_sql import FILE_CTES, LINE_CTES
from shelfmine.operators.tokens import stem_words
from shelfmine.plans import matrices, words
from tests import plain_stemmers
from tests.plain_stemmers import porter, porter2
from tests.support import make_df, sort_rows, collect_rows, fetch_sql_rows

# Words and their stems, from the examples published with each algorithm.
PUBLISHED_STEMS = {
    "porter": "caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre plastered:plaster "
    "bled:bled motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan "
    "falling:fall hissing:hiss fizzed:fizz failing:fail filing:file happy:happi sky:sky relational:relat "
    "conditional:condit rational:ration digitizer:digit operator:oper feudalism:feudal decisiveness:decis "
    "hopefulness:hope triplicate:triplic formative:form electrical:electr goodness:good revival:reviv "
    "allowance:allow airliner:airlin replacement:replac adoption:adopt communism:commun probate:probat rate:rate "
    "cease:ceas controll:control roll:roll generalizations:gener oscillators:oscil skies:ski generously:gener",
    "porter2": "consign:consign consigned:consign consignment:consign consistency:consist consolation:consol "
    "consolatory:consolatori consolingly:consol conspicuously:conspicu conspiracy:conspiraci constable:constabl "
    "constancy:constanc knackeries:knackeri knaves:knave kneeling:kneel knightly:knight knitting:knit "
    "knives:knive generate:generat generously:generous communism:communism ties:tie cries:cri gas:gas gaps:gap "
    "kiwis:kiwi cry:cri by:by say:say luxuriated:luxuri hoping:hope skies:sky dying:die news:news "
    "herrings:herring proceed:proceed ship's:ship",
}


def compute_stems(spark, word_list, algorithm):
    return dict(
        collect_rows(
            stem_words(
                make_df(spark, "word string", [(word,) for word in word_list]),
                algorithm,
            )
        )
    )


def build_index(items):
    return {item: index for index, item in enumerate(sorted(set(items)))}


@pytest.mark.parametrize("algorithm", PUBLISHED_STEMS)
def test_published_examples(spark, algorithm):
    expected = dict(pair.split(":") for pair in PUBLISHED_STEMS[algorithm].split())
    assert compute_stems(spark, expected, algorithm) == expected


@pytest.mark.parametrize("algorithm, plain", [("porter", porter), ("porter2", porter2)])
def test_matches_reference_stemmer(spark, algorithm, plain):
    rng = random.Random(1)
    prefixes = ["", "", "", "gener", "commun", "arsen", "'", "y", "inn", "proce", "sk"]
    suffixes = [*plain_stemmers.STEP_2, *plain_stemmers.STEP_3, *plain_stemmers.STEP_4]
    suffixes += "s s ss sses ies ied us eed ed ed ing ing ly y y e e l ll bli ogi eli lessli ou at bl iz ' 's".split()
    synthetic_words = {
        rng.choice(prefixes)
        + "".join(
            rng.choices("aaeeioouybccdllmnpprssttwxzé1’\U00020bb7", k=rng.randrange(7))
        )
        + "".join(rng.choices(suffixes, k=rng.randrange(4)))
        for _ in range(60_000)
    } | {"s", "ab" * 20_000 + "ations", "b" * 40_000 + "ing"}
    assert compute_stems(spark, synthetic_words, algorithm) == {
        word: plain(word) for word in synthetic_words
    }


def test_unknown_algorithm_raises(spark):
    with pytest.raises(ValueError, match="Unknown stemmer"):
        compute_stems(spark, ["word"], "lancaster")


def test_stemmed_tokens(spark, odd_dir):
    tokens = fetch_sql_rows(
        odd_dir,
        f"{LINE_CTES} SELECT book_id, line_no, pos, chapter, word FROM chapter_words",
    )
    assert collect_rows(words.stemmed_tokens(spark, odd_dir)) == [
        (*token, porter(token[-1])) for token in tokens
    ]


@pytest.mark.parametrize(
    "analysis, source",
    [
        (
            words.stemmed_title_tokens,
            f"{LINE_CTES} SELECT title, word FROM listed_words",
        ),
        (words.stemmed_file_tokens, f"{FILE_CTES} SELECT doc_id, word FROM file_words"),
    ],
    ids=["titles", "files"],
)
def test_stemmed_tokens_of_whole_books(spark, odd_dir, analysis, source):
    result = analysis(spark, odd_dir).drop("book_id", "line_no", "pos")
    assert collect_rows(result) == [
        (book, word, porter(word)) for book, word in fetch_sql_rows(odd_dir, source)
    ]


@pytest.mark.parametrize("library", ["sample_dir", "odd_dir"])
def test_prepared_stemmed_files(spark, request, library):
    data_dir = request.getfixturevalue(library)
    stop_words = {
        word
        for (word,) in fetch_sql_rows(
            data_dir, "SELECT word FROM stop_words WHERE lexicon = 'basic'"
        )
    }
    punctuation = regex.compile(
        rf"((?<=[\p{{L}}\p{{N}}])-(?=[\p{{L}}\p{{N}}]))|[{regex.escape(string.punctuation)}]"
    )
    term_counts = Counter()
    for doc_id, text in fetch_sql_rows(
        data_dir, "SELECT doc_id, coalesce(text, '') FROM book_files"
    ):
        normalized = regex.sub(r"(?s)<.+?>|[\p{Z}\p{C}]", " ", text).lower()
        tokens = [
            token
            for token in punctuation.sub(r"\1", normalized).split(" ")
            if token not in stop_words
        ]
        terms = [porter2(regex.sub("[0-9]", "", token)) for token in tokens]
        term_counts.update((doc_id, term) for term in terms if len(term) >= 3)
    term_ids = build_index(term for _, term in term_counts)
    expected = [
        (doc_id, term, term_ids[term], n) for (doc_id, term), n in term_counts.items()
    ]
    assert collect_rows(matrices.prepared_stemmed_files(spark, data_dir)) == sort_rows(
        expected
    )
