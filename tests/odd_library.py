"""A small library dataset of edge-case rows. All of its text, including the corrupted parts, is synthetic."""

import random
from datetime import UTC, datetime, timedelta

from tests.support import write_table

NEW_YEAR = datetime(2025, 1, 1, 23, 30, tzinfo=UTC)
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

VOCABULARY = (
    "love love love man woman death body sex thou thee thy walt the the and not never without green sea sea "
    "waves Ishmael Ishmael ship's o’er hopping skies generously gloves"
).split()

EDGE_CASE_LINES = [
    None,
    "",
    " \t",
    " BOOK III",
    "BOOK",
    "Book of gloves for a woman",
    "BOOK\N{NO-BREAK SPACE}IV",
    "*** %%%",
    "'tis _fine_ U.S.A. end.Next 3.14 and 1,000 a:b",
    "well-worn--rang a-b-c -edge- \U00020bb7-sea x1-2y s",
    "<i>not</i> love <> green > sea < open",
    "Été e\N{COMBINING ACUTE ACCENT}te ÜBER Straße 風古石 \x0c\x1a Лязоль",
    "Walt sings green sea thou walt thee",
]

FILES = [
    (
        "1.txt",
        1,
        10,
        f"{BOM}Licence\r\n*** START OF IT\r\n\r\nProduced by A\r\nand B\r\n \t\r\nCHAPTER I\r\n"
        "love sea\r\n\r\nProduced by hand\r\n\r\n*** END OF IT\r\nchapter 9 footer\r\n",
    ),
    (
        "1 (copy)+[2].txt",
        1,
        70,
        "chapter 1 green\rsea\nChapter\tno\nchapter 2\nproject waves waves",
    ),
    (
        "2a.txt",
        2,
        5,
        "*** END OF early\n*** START OF A\nTranscriber's note\n\n sea\n*** START OF B\n*** END OF\n",
    ),
    ("2b.txt", 2, 5, "*** START OF A\n*** END OF A\nlove"),
    (
        "3.txt",
        3,
        20,
        "Prepared by C\n\n\nProduced by D\n\n  Produced by E\n\n\nsea sea death\n\n\n*** END OF",
    ),
    ("3-empty.txt", 3, 80, ""),
    ("4.txt", 4, 20, "man woman body"),
    ("4-blank.txt", 4, 75, " \r\n\r\n"),
    ("5.txt", 5, 61, "*** START OF X\nonly new\r\r\n"),
    ("99.txt", 99, 1, "no catalog row"),
    ("_notes: 100%.gz", None, 3, "stray love notes"),
    ("null.txt", 6, 3, None),
    ("mark.txt", 7, 3, BOM),
    ("break.txt", 8, 3, "\n"),
]

CATALOG = [
    (1, "Sea Songs", 1, "en", True, "public domain"),
    (2, "Sea Songs", None, "en", True, "public domain"),
    (3, "Sea Songs", None, "en", True, "public domain"),
    (4, 'Two\n"Lines"', 1, "en", True, "public domain"),
    (5, "Vagues", 2, "en/fr", True, "public domain"),
    (6, None, None, None, None, None),
    (7, "Locked", 3, "en", True, "copyrighted"),
    (8, "", 3, "en", None, "public domain"),
]

REQUESTED_TITLES = [
    "Sea Songs",
    "Sea Songs",
    "\tsea songs ",
    'Two\n"Lines"',
    "Vagues",
    "Locked",
    "Unheard",
    "",
    None,
]

STOP_WORDS = [
    *[(word, "basic") for word in ("the", "the", "and", "not", "of", None)],
    *[
        (word, "broad")
        for word in ("the", "a", "never", "", "Green", "sea ", 'odd,"entry"\n')
    ],
]

LEXICON = [
    ("love", "joy", 1),
    ("love", "positive", 1),
    ("love", "positive", 1),
    ("love", "positive", 0),
    ("death", "negative", 1),
    ("death", "fear", 1),
    ("sea", "positive", 1),
    ("sea", "negative", 1),
    ("never", "negative", 1),
    ("Green", "trust", 1),
    ("waves", "surprise", 0),
    ("body", "anger", None),
    ("body", "anger", 2),
    (None, "joy", 1),
    ("", "joy", 1),
]


def write_edge_case_library(output_dir, themed_books=0):
    """Write all input tables, adding ``themed_books`` extra books with themes for topic models to recover."""
    rng = random.Random(7)
    lines = _generate_lines(rng)
    texts = [*EDGE_CASE_LINES, *(file[-1] for file in FILES), "sea sea", "sea sea"]
    terms, documents = _generate_models(rng)
    tables = {
        "book_lines": lines,
        "book_files": [
            (name, book_id, NEW_YEAR + timedelta(days), text)
            for name, book_id, days, text in FILES
        ],
        "book_catalog": list(CATALOG),
        "reading_list": list(enumerate(REQUESTED_TITLES)),
        "stop_words": STOP_WORDS,
        "emotion_lexicon": LEXICON,
        "model_terms": terms,
        "model_documents": documents,
        "sweep_samples": _generate_sweeps(rng),
        "documents": [
            (doc_id, text, ["en", None, "fr"][doc_id % 3])
            for doc_id, text in enumerate(texts)
        ],
        "pages": list(
            enumerate(
                [*texts, "<p\nclass=x>The R2-D2 &amp; 42nd</p><script>var t</script>"]
            )
        ),
    }
    for book_id in range(100, 100 + themed_books):
        book_lines = _generate_themed_text(rng, theme=book_id % 6)
        tables["book_lines"] += [
            (book_id, line_no, line, NEW_YEAR)
            for line_no, line in enumerate(book_lines)
        ]
        tables["book_files"].append(
            (f"{book_id}.txt", book_id, NEW_YEAR, "\n".join(book_lines))
        )
        tables["book_catalog"].append(
            (book_id, f"Volume {book_id}", 9, "en", True, "public domain")
        )
        tables["reading_list"].append((book_id, f"Volume {book_id}"))
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def _generate_lines(rng):
    """Generate skewed line rows: book 1 has most lines, one duplicated line is a third of all rows, and book 3 has no heading."""
    line_counts = {1: 150, 2: 30, 3: 10, 4: 20, 5: 15, 6: 15, 99: 15}
    rows = [(7, 5, None, NEW_YEAR), (8, 2**40, "BOOK the", NEW_YEAR)]
    for book_id, line_count in line_counts.items():
        line_no = rng.randrange(3)
        for index in range(line_count):
            if book_id != 3 and index % 13 in (3, 4):
                text = f"BOOK {rng.choice('IVX')}"
            elif index % 3 == 0:
                text = EDGE_CASE_LINES[
                    (index // 3 + index // 39) % len(EDGE_CASE_LINES)
                ]
            else:
                text = " ".join(rng.choices(VOCABULARY, k=rng.randrange(1, 12)))
            rows.append(
                (book_id, line_no, text, NEW_YEAR + timedelta(hours=rng.randrange(100)))
            )
            line_no += rng.choice([1, 1, 1, 1, 2, 9])
    rows += rng.sample(rows, 40) + [rows[5]] * 150
    rng.shuffle(rows)
    return rows


def _generate_themed_text(rng, theme):
    """Generate five chapters of lines. Most use the vocabulary of ``theme``, the rest that of a random theme."""
    lines = []
    for line_no in range(100):
        initial = "bdfgkl"[theme if rng.random() < 0.8 else rng.randrange(6)]
        words = [
            f"{initial}{vowel}{final}" for vowel in "aeiou" for final in "bckmnprt"
        ]
        line = " ".join(
            rng.choices(words, [1 / (rank + 3) for rank in range(len(words))], k=6)
        )
        # Never put a heading on every tenth line, so that those lines form an unbiased holdout set.
        lines.append("BOOK I" if line_no % 20 == 1 else line)
    return lines


def _generate_models(rng):
    """Generate topic model rows. Model 2 has a single document, and one topic in model 3 has a constant gamma."""
    terms, documents = [], []
    for model_id, n_topics, n_documents in ((1, 5, 12), (2, 3, 1), (3, 4, 6)):
        vocabulary = sorted(set(map(str.lower, VOCABULARY)))[::model_id] + ["unused"]
        for topic in range(1, n_topics + 1):
            weights = [1] + [rng.choice([0, 1, 1, 2, 5]) for _ in vocabulary[2:]] + [0]
            terms += [
                (model_id, topic, term, weight / sum(weights))
                for term, weight in zip(vocabulary, weights)
            ]
        for document in range(n_documents):
            weights = [rng.choice([1, 1, 3]) for _ in range(n_topics)]
            if model_id == 3:
                weights[0] = sum(weights[1:])
            length = rng.randrange(1, 50)
            documents += [
                (model_id, f"d{document}", topic, weight / sum(weights), length)
                for topic, weight in enumerate(weights, start=1)
            ]
    return terms, documents


def _generate_sweeps(rng):
    """Generate sweep samples. Sweep 2 has a single topic count, sweep 3 only ties, and one fit only failed (null) samples."""
    rows = [
        (1, n_topics, step, -1e6 - rng.random() * 2000)
        for n_topics in (10, 15, 30)
        for step in range(8)
    ]
    rows += [
        (3, n_topics, step, -1000.0 - step / 7)
        for n_topics in (10, 20)
        for step in range(9)
    ]
    rows += [(1, 20, 0, None), (1, 10, 9, None), (2, 10, 0, -5.0)]
    return rows + rows[:5]
