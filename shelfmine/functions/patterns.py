"""Helpers that turn regex matches into the cheapest predicates for Spark to evaluate."""

import re

from pyspark.sql import Column

_PLAIN_TEXT = re.compile(r"(\^?)([\w ]+)")

# Regex constructs treated as non-literal: short escapes and simple character classes; innermost groups; and
# wildcards, anchors and quantifiers. A quantifier that may match zero times includes the preceding character.
_CHAR_CLASS = re.compile(
    r"\\[^0-9A-Za-z]|\\[bBdDsSwWnrt]|\[\^?+(?:[^\[\]\\]|\\[^cQ])+\]"
)
_GROUP = re.compile(r"\((?:\?:|(?!\?))[^()]*\)")
_NON_LITERAL = re.compile(r"[^|]?(?:[?*]|\{[^}]*\})|[+.^$]")


def matches(text: Column, pattern: str) -> Column:
    """Return whether the regex ``pattern`` matches anywhere in ``text``.

    A literal pattern is rewritten as a substring or prefix predicate, which unlike a regex can be
    pushed down to a Parquet scan.
    """
    literal_match = _PLAIN_TEXT.fullmatch(pattern)
    if literal_match is None:
        return text.rlike(pattern)
    anchored, literal = literal_match.groups()
    return text.startswith(literal) if anchored else text.contains(literal)


def extract_required_literals(pattern: str) -> list[list[str]]:
    """Return, for each top-level alternative of a regex, the literals that every match must contain.

    The extraction is conservative: flags, quoting and other uncommon syntax yield a single alternative with no
    required literals.
    """
    simplified, num_replaced = _CHAR_CLASS.sub(".", pattern), True
    while num_replaced and not re.search(r"[\[\\]", simplified):
        simplified, num_replaced = _GROUP.subn(".", simplified)
    if re.search(r"[\[\\()]", simplified):
        return [[]]
    return [
        [literal for literal in _NON_LITERAL.split(branch) if literal]
        for branch in simplified.split("|")
    ]
