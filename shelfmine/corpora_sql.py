"""DuckDB SQL definitions of the study's corpora, as CTEs shared by the other ``*_sql`` modules.

These are reference queries, written for clarity rather than scale. The library never executes them.
"""

WORD_PATTERN_SQL = (
    r"'(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[''’.,;]\p{N}+)*|_)+'"
)

_WORD_LIST_CTES = """
stops AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL),
word_labels AS (SELECT DISTINCT word, sentiment FROM emotion_lexicon WHERE flag = 1),
keywords AS (SELECT unnest(['love', 'death', 'man', 'woman', 'body', 'sex']) AS keyword)"""

LINE_CTES = f"""
WITH {_WORD_LIST_CTES},
lines AS (
    SELECT *, count(*) FILTER (starts_with(text, 'BOOK ')) OVER (PARTITION BY book_id ORDER BY line_no) AS chapter
    FROM (SELECT DISTINCT * FROM book_lines)),
chapters AS (SELECT *, book_id || '_' || chapter AS document FROM lines WHERE chapter > 0),
tokens AS (
    SELECT book_id, line_no, chapter, fetched_at, unnest(words) AS word,
           (generate_subscripts(words, 1) - 1)::INT AS pos
    FROM (SELECT *, regexp_extract_all(lower(text), {WORD_PATTERN_SQL}) AS words FROM lines)),
content AS (SELECT * FROM tokens ANTI JOIN stops USING (word)),
chapter_words AS (
    SELECT *, book_id || '_' || chapter AS document
    FROM content WHERE chapter > 0 AND word NOT IN ('thee', 'thy', 'thou')),
tagged AS (SELECT * FROM content JOIN word_labels USING (word) WHERE chapter > 0),
works AS (
    SELECT min(book_id) AS book_id, title, author_id, count(*) AS editions
    FROM book_catalog SEMI JOIN reading_list USING (title)
    WHERE language = 'en' AND rights = 'public domain' AND has_text
    GROUP BY title, author_id),
listed_words AS (SELECT title, word FROM content JOIN works USING (book_id)),
runs AS (
    SELECT book_id, line_no, pos, word AS word1, lead(word) OVER line AS word2, lead(word, 2) OVER line AS word3
    FROM tokens WINDOW line AS (PARTITION BY book_id, line_no ORDER BY pos)),
bigrams AS (
    SELECT *, word1 || ' ' || word2 AS bigram FROM runs
    WHERE word1 NOT IN ('thou', 'walt') AND word2 <> 'thou'
      AND word1 NOT IN (FROM stops) AND word2 NOT IN (FROM stops)),
trigrams AS (SELECT * FROM bigrams WHERE word3 IS NOT NULL AND word3 NOT IN (FROM stops))"""

FILE_CTES = rf"""
WITH {_WORD_LIST_CTES},
file_lines AS (
    SELECT doc_id, book_id, generate_subscripts(parts, 1) - 1 AS line_no,
           regexp_replace(unnest(parts), '\r?\n$', '') AS text
    FROM (SELECT *, regexp_extract_all(regexp_replace(text, '^\x{{FEFF}}', ''), '[^\n]*\n|[^\n]+') AS parts
          FROM book_files)),
file_words AS (
    SELECT * FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), {WORD_PATTERN_SQL})) AS word FROM book_files)
    ANTI JOIN stops USING (word)),
story_words AS (SELECT * FROM file_words WHERE word NOT IN ('project', 'gutenberg', 'chapter')),
accepted AS (SELECT * FROM book_files WHERE book_id IS NOT NULL AND text <> ''),
current_files AS (
    SELECT *, count(*) OVER (PARTITION BY book_id) AS issues FROM accepted
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY modified_at DESC, doc_id DESC) = 1)"""

MODEL_CTES = f"""
WITH {_WORD_LIST_CTES},
shares AS (
    SELECT model_id, topic, sum(doc_length * gamma) / sum(doc_length) AS share FROM model_documents GROUP BY ALL),
weighted AS (
    SELECT *, sum(share * beta) OVER same_term AS marginal, sum(beta) OVER same_term AS beta_sum
    FROM model_terms JOIN shares USING (model_id, topic) WINDOW same_term AS (PARTITION BY model_id, term))"""
