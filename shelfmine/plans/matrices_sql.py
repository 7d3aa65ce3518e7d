"""DuckDB SQL equivalents of the plans in `shelfmine.plans.matrices` that do not require a stemmer."""

from shelfmine.corpora_sql import LINE_CTES

# Tokenize ``text`` into cleaned terms. DuckDB regexes have no lookaround, so intra-word hyphens are masked as
# U+0001 while punctuation is removed. Masking takes two passes to match both hyphens in "a-b-c".
_NORMALIZED_TEXT = r"lower(regexp_replace(regexp_replace(text, '(?s)<.+?>', ' ', 'g'), '[\p{Z}\p{C}]', ' ', 'g'))"
_MASK_HYPHENS_ARGS = r"'([\p{L}\p{N}])-([\p{L}\p{N}])', '\1' || chr(1) || '\2', 'g'"
_MASKED_TEXT = f"regexp_replace(regexp_replace({_NORMALIZED_TEXT}, {_MASK_HYPHENS_ARGS}), {_MASK_HYPHENS_ARGS})"
_TOKENS = f"string_split(replace(regexp_replace({_MASKED_TEXT}, '[[:punct:]]', '', 'g'), chr(1), '-'), ' ')"
_TERMS_CTES = f"""
split AS (SELECT * EXCLUDE (text), {_TOKENS} AS parts FROM texts),
terms AS (
    SELECT *, regexp_replace(token, '[0-9]', '', 'g') AS term
    FROM (SELECT * EXCLUDE (parts), unnest(parts) AS token, generate_subscripts(parts, 1) AS pos FROM split)
    WHERE token NOT IN (SELECT word FROM stop_words WHERE lexicon = 'basic' AND word IS NOT NULL)
      AND length(term) >= 3)"""

CHAPTER_TERM_MATRIX = f"""{LINE_CTES}
SELECT document, word AS term, (dense_rank() OVER (ORDER BY word) - 1)::INT AS term_id, count(*) AS n
FROM chapter_words GROUP BY document, word"""

TITLE_TERM_VECTORS = f"""{LINE_CTES},
matrix AS (
    SELECT title, dense_rank() OVER (ORDER BY word) - 1 AS term_id, count(*) AS n
    FROM listed_words GROUP BY title, word)
SELECT title, (SELECT max(term_id) + 1 FROM matrix)::INT AS vocabulary_size, count(*)::INT AS terms,
       sum(n)::BIGINT AS words, string_agg(term_id || ':' || n, ' ' ORDER BY term_id) AS cells
FROM matrix GROUP BY title"""

PRUNED_VOCABULARY = f"""{LINE_CTES},
kept AS (
    SELECT word AS term, count(*) AS n, count(DISTINCT document) AS holders
    FROM chapter_words GROUP BY word HAVING holders >= 2 ORDER BY n DESC, word LIMIT 5000)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_id, n, holders AS chapters FROM kept"""

CLEANED_WEB_PAGES = f"""
WITH texts AS (SELECT page_id, html AS text FROM pages), {_TERMS_CTES}
SELECT page_id, coalesce(string_agg(term, ' ' ORDER BY pos), '') AS cleaned, count(term) AS terms
FROM (SELECT page_id FROM pages) LEFT JOIN terms USING (page_id) GROUP BY page_id"""

PREPARED_LINE_CORPUS = f"""{LINE_CTES},
texts AS (SELECT book_id, line_no, chapter, text FROM chapters), {_TERMS_CTES}
SELECT book_id, line_no, term, chapter, dense_rank() OVER (ORDER BY book_id, line_no) - 1 AS doc_no,
       (dense_rank() OVER (ORDER BY term) - 1)::INT AS term_id, count(*) AS n
FROM terms GROUP BY book_id, line_no, term, chapter"""
