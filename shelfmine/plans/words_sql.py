"""DuckDB SQL equivalents of the queries in `shelfmine.plans.words`."""

from shelfmine.corpora_sql import FILE_CTES, LINE_CTES, WORD_PATTERN_SQL

WORD_TOKENS = f"{LINE_CTES} SELECT book_id, line_no, pos, word FROM tokens"

WORD_COUNTS = f"""{LINE_CTES}
SELECT word, count(*) AS n, n / sum(n) OVER () AS proportion, row_number() OVER (ORDER BY n DESC, word) AS place
FROM chapter_words GROUP BY word"""

CHAPTER_WORD_COUNTS = (
    f"{LINE_CTES} SELECT document, word, count(*) AS n FROM chapter_words GROUP BY ALL"
)

NOVEL_CHAPTER_WORD_COUNTS = f"""{FILE_CTES},
placed AS (
    SELECT doc_id, text, count(*) FILTER (starts_with(lower(text), 'chapter ')) OVER so_far AS chapter
    FROM file_lines WINDOW so_far AS (PARTITION BY doc_id ORDER BY line_no)
    QUALIFY chapter > 0 AND count(*) FILTER (starts_with(text, '*** END OF')) OVER so_far = 0)
SELECT doc_id, chapter, word, count(*) AS n
FROM (SELECT doc_id, chapter, unnest(regexp_extract_all(lower(text), {WORD_PATTERN_SQL})) AS word FROM placed)
ANTI JOIN stops USING (word) WHERE word NOT IN ('project', 'gutenberg', 'chapter') GROUP BY ALL"""

CHUNK_WORD_COUNTS = f"""{LINE_CTES},
chunked AS (
    SELECT book_id, word, (row_number() OVER (PARTITION BY book_id ORDER BY line_no, pos) + 999) // 1000 AS chunk
    FROM tokens)
SELECT book_id, chunk, word, count(*) AS n FROM chunked ANTI JOIN stops USING (word) GROUP BY ALL"""

CHAPTER_WORD_TF_IDF = f"""{LINE_CTES},
weights AS (
    SELECT book_id, chapter, word, count(*) AS n, n / sum(n) OVER (PARTITION BY book_id, chapter) AS tf,
           ln(count(DISTINCT chapter) OVER (PARTITION BY book_id)
              / count(*) OVER (PARTITION BY book_id, word)) AS idf
    FROM chapter_words GROUP BY book_id, chapter, word)
SELECT *, tf * idf AS tf_idf FROM weights"""

DOCUMENT_KEYWORDS = f"""
WITH weights AS (
    SELECT doc_id, word, count(*) AS n,
           n / sum(n) OVER (PARTITION BY doc_id) * ln(count(DISTINCT doc_id) OVER (PARTITION BY lang)
                                                      / count(*) OVER (PARTITION BY lang, word)) AS tf_idf
    FROM (SELECT doc_id, lang, unnest(regexp_extract_all(lower(text), {WORD_PATTERN_SQL})) AS word FROM documents)
    GROUP BY doc_id, lang, word)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(tf_idf, 9) DESC, word)::INT AS place,
       word, n, tf_idf
FROM weights QUALIFY place <= 5"""

NAME_STOP_CANDIDATES = rf"""{LINE_CTES},
inner_tokens AS (SELECT book_id, unnest(regexp_extract_all(text, {WORD_PATTERN_SQL})[2:]) AS token FROM lines)
SELECT book_id, lower(token) AS word, count(*) AS n,
       count(*) FILTER (regexp_matches(token, '^\p{{Lu}}')) AS capitalised
FROM inner_tokens WHERE lower(token) NOT IN (FROM stops)
GROUP BY ALL HAVING n >= 5 AND 10 * capitalised >= 9 * n"""

LISTED_WORD_CONTRAST = f"""{LINE_CTES},
sides AS (
    SELECT word, count(listed.book_id) AS n_listed, count(*) - count(listed.book_id) AS n_rest
    FROM content
    LEFT JOIN (SELECT book_id FROM book_catalog SEMI JOIN reading_list USING (title)) listed USING (book_id)
    GROUP BY word)
SELECT *, ((n_listed + 1) / sum(n_listed + 1) OVER ()) / ((n_rest + 1) / sum(n_rest + 1) OVER ()) AS ratio
FROM sides"""
