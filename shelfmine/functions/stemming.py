"""English stemmers implemented as Spark column expressions.

Both follow M. F. Porter's published rules: the original algorithm (1980) and its revision, Porter2.
They expect lowercase tokens as produced by the tokenizers, and treat characters outside a-z as consonants.
"""

import operator
from collections.abc import Callable, Collection, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinels for a consonant y, a removed verb suffix, and a word that the remaining steps must skip. They are
# control characters, which never appear in a word after tokenization or cleaning.
_Y, _CUT, _SHIELD = "\x01", "\x02", "\x03"

_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy]"
_SYLLABLE = f"{_CONSONANT}*+{_VOWEL}++{_CONSONANT}"
_SHORT_ENDING = f"{_CONSONANT}{_VOWEL}[^aeiouywx{_Y}]"

# Suffix tables for steps 2 to 4 of the original algorithm.
_PORTER_STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_PORTER_STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_PORTER_STEP_4 = "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()

# Suffix tables for the same steps in Porter2, derived from the original tables.
_PORTER2_STEP_2 = _PORTER_STEP_2 | {
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
_PORTER2_STEP_3 = _PORTER_STEP_3 | {"tional": "tion", "ational": "ate"}
_PORTER2_STEP_4 = [suffix for suffix in _PORTER_STEP_4 if suffix != "ou"]

# Suffixes that match only when preceded by one of the given letters.
_REQUIRED_PRECEDING_LETTERS = {"ion": "st", "ogi": "l", "li": "cdeghkmnrt"}

# Porter2 exceptions: irregular forms, invariant words, and words that only have a plural suffix removed.
_PORTER2_IRREGULAR = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
_PORTER2_UNCHANGED = ["sky", "news", "howe", "atlas", "cosmos", "bias", "andes"]
_PORTER2_UNINFLECTED = [
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
]

# Prefixes that Porter2 treats as a single syllable.
_PORTER2_PREFIXES = "gener|commun|arsen"


class _StemStep(NamedTuple):
    """A stemming step whose transformation (``change``) only affects words ending in one of ``endings``."""

    endings: Collection[str]
    change: Callable[[Column], Column]

    def apply(self, stem: Column) -> Column:
        return F.when(_may_end_with(stem, self.endings), self.change(stem)).otherwise(
            stem
        )


def porter_stem(word: Column) -> Column:
    """Stem a word with the original Porter algorithm. One-letter words are stemmed too, so the result may be empty."""
    one_syllable = _SYLLABLE
    two_syllables = _SYLLABLE * 2
    return _apply_steps(
        word,
        # Plurals, verb suffixes and final y.
        _regex_step(["s"], "(ss|i)es$|(?<!s)s$", "$1"),
        _regex_step(["eed"], f"^({one_syllable}.*ee)d$", "$1"),
        _verb_ending_step(
            ["ed", "ing"],
            short_word=f"{_CONSONANT}*{_SHORT_ENDING}",
            doubled="[^aeiouylsz]",
        ),
        _regex_step(["y", _Y], f"^({_CONSONANT}*+{_VOWEL}.*).$", "$1i"),
        # Derivational suffixes, outermost first.
        _suffix_rewrite_step(_PORTER_STEP_2, after=one_syllable),
        _suffix_rewrite_step(_PORTER_STEP_3, after=one_syllable),
        _regex_step(
            _PORTER_STEP_4,
            _longest_suffix_pattern(_PORTER_STEP_4, after=two_syllables),
            "$1",
        ),
        # Final e and double l.
        _regex_step(
            ["e"],
            f"^((?:{two_syllables}|(?!.*{_SHORT_ENDING}e$){one_syllable}).*)e$",
            "$1",
        ),
        _regex_step(["ll"], f"^({two_syllables}.*)l$", "$1"),
    )


def porter2_stem(word: Column) -> Column:
    """Stem a word with the Porter2 English algorithm (as of 2021)."""
    one_syllable = f"(?>{_PORTER2_PREFIXES}|{_SYLLABLE})"
    two_syllables = one_syllable + _SYLLABLE
    short_word = (
        f"{_CONSONANT}*{_SHORT_ENDING}|{_VOWEL}{_CONSONANT}|{_PORTER2_PREFIXES}"
    )
    exception_stem = _look_up(
        _PORTER2_IRREGULAR | {invariant: invariant for invariant in _PORTER2_UNCHANGED},
        word,
    )
    regular_stem = _apply_steps(
        F.when(word.startswith("'"), F.substr(word, F.lit(2))).otherwise(word),
        # Possessives, plurals, verb suffixes and final y.
        _regex_step(["'", "'s"], "'(?:s'?)?$", ""),
        _regex_step(
            ["s", "ied"],
            f"^(?:(.*ss)es|(..+i)e[sd]|(.?ie)[sd]|({_CONSONANT}*+{_VOWEL}.*[^us])s)$",
            "$1$2$3$4",
        ),
        _regex_step(
            _PORTER2_UNINFLECTED,
            f"^({'|'.join(_PORTER2_UNINFLECTED)})$",
            f"$1{_SHIELD}",
        ),
        _regex_step(["eed", "eedly"], f"^({one_syllable}.*ee)d(?:ly)?$", "$1"),
        _verb_ending_step(
            ["ed", "edly", "ing", "ingly"], short_word, doubled="[bdfgmnprt]"
        ),
        _regex_step(["y", _Y], f"^(.+{_CONSONANT}).$", "$1i"),
        # Derivational suffixes, outermost first.
        _suffix_rewrite_step(_PORTER2_STEP_2, after=one_syllable),
        _suffix_rewrite_step(
            _PORTER2_STEP_3, after=f"(?>(?!.*ative$){one_syllable}|{two_syllables})"
        ),
        _regex_step(
            _PORTER2_STEP_4,
            _longest_suffix_pattern(_PORTER2_STEP_4, after=two_syllables),
            "$1",
        ),
        # Double l and final e.
        _regex_step(["ll"], f"^({two_syllables}.*)l$", "$1"),
        _regex_step(
            ["e"],
            f"^((?:{two_syllables}|(?!(?:.*{_SHORT_ENDING}|{_VOWEL}{_CONSONANT})e$){one_syllable}).*)e$",
            "$1",
        ),
    )
    return F.when(F.length(word) < 3, word).otherwise(
        F.coalesce(exception_stem, regular_stem)
    )


STEMMERS: Mapping[str, Callable[[Column], Column]] = {
    "porter": porter_stem,
    "porter2": porter2_stem,
}


def _apply_steps(word: Column, *steps: _StemStep) -> Column:
    """Apply the steps in order, short-circuiting when the word's suffix rules out all of them.

    The word is wrapped in a single-element array so that a step can reference its input several times without
    duplicating the earlier steps in the expression tree.
    """
    transforms = [_mark_consonant_y, *[step.apply for step in steps], _remove_markers]
    is_candidate = _may_end_with(
        word, [suffix for step in steps for suffix in step.endings]
    )
    return F.when(
        is_candidate, reduce(F.transform, transforms, F.array(word))[0]
    ).otherwise(word)


def _may_end_with(word: Column, suffixes: Collection[str]) -> Column:
    """Prefilter on the last one or two characters, which is much cheaper than a regex match."""
    tails = sorted({suffix[-2:] for suffix in suffixes})
    conditions = [
        F.substring(word, -length, length).isin(
            [tail for tail in tails if len(tail) == length]
        )
        for length in sorted(set(map(len, tails)))
    ]
    return reduce(operator.or_, conditions)


def _regex_step(suffixes: Collection[str], pattern: str, replacement: str) -> _StemStep:
    return _StemStep(
        suffixes, lambda stem: F.regexp_replace(stem, pattern, replacement)
    )


def _suffix_rewrite_step(suffix_map: Mapping[str, str], after: str) -> _StemStep:
    pattern = _longest_suffix_pattern(suffix_map, after)

    def replace_suffix(stem: Column) -> Column:
        replacement = _look_up(suffix_map, F.regexp_extract(stem, pattern, 2))
        return F.concat_ws("", F.regexp_replace(stem, pattern, "$1"), replacement)

    return _StemStep(suffix_map, replace_suffix)


def _verb_ending_step(
    suffixes: Collection[str], short_word: str, doubled: str
) -> _StemStep:
    """Strip -ed or -ing after a vowel, then restore a silent e (hoping) or undouble a consonant (hopping)."""

    def strip_suffix(stem: Column) -> Column:
        stripped = F.regexp_replace(
            stem,
            f"^({_CONSONANT}*+{_VOWEL}.*)(?!(?<=e)ed)(?:{'|'.join(suffixes)})$",
            f"$1{_CUT}",
        )
        restored = F.regexp_replace(
            stripped, f"^(.*(?:at|bl|iz)|{short_word}){_CUT}", "$1e"
        )
        return F.regexp_replace(restored, rf"(?:({doubled})\1)?{_CUT}", "$1")

    return _StemStep(suffixes, strip_suffix)


def _longest_suffix_pattern(suffixes: Collection[str], after: str) -> str:
    """Build a regex that captures the stem and the longest suffix, provided the stem starts with ``after``.

    Negative lookbehinds prevent falling back to a shorter suffix when the longest one leaves too short a stem.
    """
    alternatives = []
    for suffix in suffixes:
        longer_suffixes = [
            other for other in suffixes if other != suffix and other.endswith(suffix)
        ]
        lookbehinds = [
            f"(?<!{other.removesuffix(suffix)})" for other in longer_suffixes
        ]
        if suffix in _REQUIRED_PRECEDING_LETTERS:
            lookbehinds.append(f"(?<=[{_REQUIRED_PRECEDING_LETTERS[suffix]}])")
        alternatives.append("".join(lookbehinds) + suffix)
    return f"^({after}.*?)({'|'.join(alternatives)})$"


def _look_up(mapping: Mapping[str, str], key: Column) -> Column:
    entries = ",".join(f"{k}:{v}" for k, v in mapping.items())
    return F.try_element_at(F.str_to_map(F.lit(entries)), key)


def _mark_consonant_y(word: Column) -> Column:
    return F.when(
        word.contains("y"), F.regexp_replace(word, f"(^|{_VOWEL})y", f"$1{_Y}")
    ).otherwise(word)


def _remove_markers(stem: Column) -> Column:
    return F.replace(F.replace(stem, F.lit(_Y), F.lit("y")), F.lit(_SHIELD))
