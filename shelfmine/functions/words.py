"""Column expressions for word tokenization and n-grams."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words keep internal apostrophes and dots (o'er, u.s.a), and numbers also keep commas (1,000). Hyphens split tokens.
# The quantifiers are possessive because backtracking overflows the JVM stack on very long tokens.
WORD_PATTERN = (
    r"(?:[\p{L}\p{M}]+(?:['’.][\p{L}\p{M}]+)*+|\p{N}+(?:['’.,;]\p{N}+)*+|_)++"
)
_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}_]"

# Character classes for the default word boundaries in Unicode Standard Annex 29.
_MARKS = r"[\p{M}\p{Cf}&&[^\u200b]]*+"
_UNSPACED_SCRIPTS = (
    r"\p{IsIdeographic}\p{IsHiragana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
)
_KATAKANA = r"\p{IsKatakana}ーｰ"
# Letters and marks of scripts written without spaces, plus the two kana voicing marks.
UNSPACED_CHARACTER = (
    rf"[[{_UNSPACED_SCRIPTS}{_KATAKANA}\u3099\u309a]&&[\p{{L}}\p{{Nl}}\p{{M}}]]"
)
_LETTERS = rf"(?:[\p{{L}}\p{{Nl}}&&[^{_UNSPACED_SCRIPTS}{_KATAKANA}]]{_MARKS})++"
_DIGITS = rf"(?:\p{{Nd}}{_MARKS})++"
_UNICODE_WORD_PATTERN = "|".join(
    [
        rf"(?:{_LETTERS}(?:['‘’.:·]{_LETTERS})*+|{_DIGITS}(?:['‘’.,;]{_DIGITS})*+|\p{{Pc}})++",
        rf"(?:[{_KATAKANA}]{_MARKS})++",
        rf"[\p{{L}}\p{{Nl}}]{_MARKS}",
    ]
)


def words_as_written(text: Column | str) -> Column:
    """Tokenize ``text`` into an array of words, preserving case."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def words(text: Column | str) -> Column:
    """Tokenize ``text`` into an array of lowercase words."""
    return words_as_written(F.lower(text))


def space_delimited_words(text: Column | str) -> Column:
    """Join the `words` of ``text`` with spaces. Storing this lets `split_spaced` skip the tokenizer regex."""
    return F.array_join(words(text), " ")


def split_spaced(text: Column | str) -> Column:
    """Split the output of `space_delimited_words` into an array, or return null if it has no words."""
    return F.split(F.nullif(text, F.lit("")), " ")


def first_word(text: Column | str) -> Column:
    """Return the first word of ``text`` in lowercase, or null. The search stops at the first match."""
    return F.regexp_substr(F.lower(text), F.lit(WORD_PATTERN))


def has_word(text: Column | str) -> Column:
    """Return whether ``text`` contains at least one word."""
    return F.rlike(text, F.lit(_WORD_CHARACTER))


def unicode_words(text: Column | str) -> Column:
    """Tokenize into lowercase words using the default Unicode word boundaries, which need no spaces or dictionary.

    Each character of Chinese, hiragana, Thai and similar scripts is one token, as is a contiguous katakana sequence.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(_UNICODE_WORD_PATTERN), 0)


def unspaced_lookahead(text: Column | str, max_chars: int) -> Column:
    """For each `unicode_words` token, return up to ``max_chars`` consecutive unspaced-script characters.

    Each sequence begins at the start of its token and is empty for tokens in other scripts.
    """
    pattern = (
        rf"(?=({UNSPACED_CHARACTER}{{0,{max_chars}}}+))(?:{_UNICODE_WORD_PATTERN})"
    )
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 1)


def ngram_column_names(size: int) -> list[str]:
    """Return the column names for an n-gram of ``size`` words: ``word1``, ``word2`` and so on."""
    return [f"word{position}" for position in range(1, size + 1)]


def word_ngrams(word_array: Column | str, size: int) -> Column:
    """Return all n-grams of ``size`` words as an array of structs, with fields named by `ngram_column_names`."""
    if size < 1:
        raise ValueError(f"A run needs at least one word, not {size}.")
    num_ngrams = F.greatest(F.size(word_array) - (size - 1), F.lit(0))
    fields = enumerate(ngram_column_names(size), start=1)
    return F.arrays_zip(
        *[
            F.slice(word_array, position, num_ngrams).alias(name)
            for position, name in fields
        ]
    )
