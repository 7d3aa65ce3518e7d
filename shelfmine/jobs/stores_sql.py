"""DuckDB SQL equivalents of the jobs in `shelfmine.jobs.stores`."""

from shelfmine.corpora_sql import LINE_CTES

LIBRARY_STORE_RUN = f"""{LINE_CTES},
received AS (SELECT book_id, count(*) AS n FROM book_lines GROUP BY book_id),
spaced AS (SELECT *, line_no - 1 - lag(line_no, 1, -1) OVER (PARTITION BY book_id ORDER BY line_no) AS gap FROM lines)
SELECT book_id, count(*) AS lines, n - count(*) AS repeats, count(*) - count(text) AS null_lines,
       max(line_no) + 1 - count(*) AS missing, count(*) FILTER (gap > 0) AS gaps, max(chapter) AS chapters,
       count(*) FILTER (chapter = 0) AS front_lines
FROM spaced JOIN received USING (book_id) GROUP BY book_id, n"""

SEARCH_INDEX_RUN = f"""{LINE_CTES},
literals AS (SELECT DISTINCT word AS pattern FROM word_labels WHERE word <> ''),
patterns AS (SELECT unnest(['lov(e|ing)', '[Dd]eath|dying', 'wom[ae]n', '^BOOK', '[0-9]{{4}}']) AS pattern)
SELECT kind, pattern, book_id, count(*) AS lines, min(line_no) AS first_line, arg_min(text, line_no) AS quote
FROM (SELECT 'literal' AS kind, * FROM lines JOIN literals ON contains(text, pattern)
      UNION ALL SELECT 'regex', * FROM lines JOIN patterns ON regexp_matches(text, pattern))
GROUP BY ALL"""
