"""DuckDB SQL equivalents of the jobs in `shelfmine.jobs.ingest`, assuming an initially empty store."""

from shelfmine.corpora_sql import FILE_CTES

LIBRARY_INGEST_RUN = rf"""{FILE_CTES},
without_header AS (
    SELECT * FROM file_lines SEMI JOIN current_files USING (doc_id)
    QUALIFY coalesce(
        line_no > min(line_no) FILTER (starts_with(text, '*** START OF')) OVER (PARTITION BY doc_id), true)),
without_footer AS (
    SELECT *, regexp_matches(text, '[^ \t]') AS filled FROM without_header
    QUALIFY coalesce(
        line_no < min(line_no) FILTER (starts_with(text, '*** END OF')) OVER (PARTITION BY doc_id), true)),
paragraphs AS (
    SELECT *, filled AND NOT lag(filled, 1, false) OVER (PARTITION BY doc_id ORDER BY line_no)
              AND NOT regexp_matches(text, '^(Produced by|Prepared by|Transcriber)') AS opens_text
    FROM without_footer)
SELECT book_id, p.line_no - min(p.line_no) FILTER (opens_text) OVER book AS line_no, text, title
FROM paragraphs p LEFT JOIN book_catalog USING (book_id) WINDOW book AS (PARTITION BY book_id)
QUALIFY p.line_no BETWEEN min(p.line_no) FILTER (opens_text) OVER book
                      AND max(p.line_no) FILTER (filled) OVER book"""

WORD_COUNT_REFRESH = f"""{FILE_CTES},
old_files AS (
    SELECT * FROM accepted WHERE epoch(modified_at) < epoch(TIMESTAMP '2025-03-01')
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY modified_at DESC, doc_id DESC) = 1),
states AS (
    SELECT book_id, doc_id, true AS is_old FROM old_files UNION ALL SELECT book_id, doc_id, false FROM current_files)
SELECT book_id, word, count(*) FILTER (is_old) AS n_old, count(*) FILTER (NOT is_old) AS n_new,
       CASE WHEN n_old = 0 THEN 'inserted' WHEN n_new = 0 THEN 'deleted'
            WHEN n_old = n_new THEN 'unchanged' ELSE 'updated' END AS outcome
FROM states JOIN file_words USING (doc_id) GROUP BY book_id, word"""
