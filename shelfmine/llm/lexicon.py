"""Weighted lexicon matching for texts with possibly obfuscated spelling."""

import re
import unicodedata
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import chain, compress, count

import ahocorasick

# Cyrillic and Greek homoglyphs of Latin letters. Capitals are mapped before case folding, because some resemble a
# different letter than their lowercase forms do.
CAPITAL_HOMOGLYPHS = str.maketrans(
    "АВЕКМНОРСТУХЅІЈΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEKMHOPCTYXSIJABEZHIKMNOPTYX"
)
SMALL_HOMOGLYPHS = str.maketrans(
    "авекмнорстухѕіјԁɡıαβεζηικμνορτυχ", "abekmhopctyxsijdgiabezhikmnoptyx"
)
# Leetspeak digits and symbols. "1" can mean "i" or "l", so both letters are normalized to "i".
LEET_SUBSTITUTIONS = bytes.maketrans(b"01345789@$!|l", b"oieastbgasiii")

_WORD = re.compile(r"[@$]?[^\W_]++(?:[@$!|]{1,2}[^\W_]++)*+")
_WORD_WITH_TRAILING_SYMBOLS = re.compile(_WORD.pattern + r"[@$]{0,2}")
_TRAILING_SYMBOL = re.compile(r"[@$＠＄](?![^\W_])")
_INVISIBLE_CHARS = dict.fromkeys(map(ord, "\u00ad\u200b\u200c\u200d\u2060\ufeff"))
_NEEDS_NORMALIZATION = re.compile(r"[^\x00-\xac\xae-\xff]")


def normalize_words(text: str | None, last_signs: bool = False) -> list[str]:
    """Split a text into words and undo obfuscation, so that ``$TUP1D`` and ``stupid`` compare equal.

    Normalizes compatibility forms, case and homoglyphs, and strips invisible characters. Digits are treated as letters
    unless the word is a number, and so are symbols followed by a letter or digit. With ``last_signs``, trailing ``@``
    and ``$`` are also treated as letters. Accents are preserved because they distinguish words.
    """
    normalized_text = unicodedata.normalize("NFKC", text or "")
    if _NEEDS_NORMALIZATION.search(normalized_text):
        normalized_text = (
            normalized_text.translate(CAPITAL_HOMOGLYPHS | _INVISIBLE_CHARS)
            .casefold()
            .translate(SMALL_HOMOGLYPHS)
        )
    words = (_WORD_WITH_TRAILING_SYMBOLS if last_signs else _WORD).findall(
        normalized_text.casefold()
    )
    normalized_words = (
        " ".join(words).encode().translate(LEET_SUBSTITUTIONS).decode().split()
    )
    for index in compress(count(), map(str.isdigit, words)):
        normalized_words[index] = words[index]
    return normalized_words


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, and an allowlist of phrases within which matches are ignored.

    A term is a word or a phrase. A trailing ``*`` makes it a prefix match.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()


class LexiconMatcher:
    """Matches all terms and exceptions of a lexicon with a single Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        # Later entries overwrite earlier ones with the same normalized form: exceptions win, then the highest weight.
        terms = (
            (term, term) for term in sorted(lexicon.weights, key=lexicon.weights.get)
        )
        for spelling, term in chain(
            terms, ((phrase, None) for phrase in lexicon.exceptions)
        ):
            if normalized := " ".join(normalize_words(spelling, last_signs=True)):
                pattern = (
                    f" {normalized}" if spelling.endswith("*") else f" {normalized} "
                )
                self._automaton.add_word(pattern, (len(pattern), len(normalized), term))
        self._automaton.make_automaton()

    def search(self, text: str | None) -> tuple[list[str], list[tuple[int, str]]]:
        """Return a text's normalized words and its `hits`, trying trailing symbols as both letters and punctuation."""
        words = normalize_words(text)
        hits = self.hits(words)
        if text and _TRAILING_SYMBOL.search(text):
            hits = sorted({*hits, *self.hits(normalize_words(text, last_signs=True))})
        return words, hits

    def hits(self, words: list[str]) -> list[tuple[int, str]]:
        """Return the first word's index and the term for each match in normalized ``words`` that no exception covers."""
        if not len(self._automaton):
            return []
        text = f" {' '.join(words)} "
        matches = [
            (end + 1 - pattern_length, n_chars, term)
            for end, (pattern_length, n_chars, term) in self._automaton.iter(text)
        ]
        hits = []
        exception_end = 0
        word_index = 0
        prev_start = 0
        for start, n_chars, term in sorted(
            matches, key=lambda match: (match[0], match[2] is not None)
        ):
            word_index = word_index + text.count(" ", prev_start, start)
            prev_start = start
            if term is None:
                exception_end = max(exception_end, start + n_chars)
            elif start + n_chars > exception_end:
                hits.append((word_index, term))
        return hits
