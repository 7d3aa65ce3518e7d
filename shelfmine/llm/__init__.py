"""Prepare language model training data from a text corpus: filtering, deduplication, scoring and packing.

Operators take a DataFrame with ``doc_id bigint`` and ``text string``. IDs may be null or duplicated. Operators that
pass their input columns through overwrite any that share a name with an output column and preserve the rest.
Conversation operators take ``conv_id, turn, role, text``. Nothing else in the library depends on this package.
"""
