"""DuckDB SQL equivalents of the plans in `shelfmine.plans.quotes`."""

from shelfmine.corpora_sql import LINE_CTES

QUOTE_SEARCH = f"""{LINE_CTES}
SELECT keyword AS pattern, book_id, line_no, chapter, text
FROM chapters JOIN keywords ON contains(text, keyword)"""

QUOTE_SEARCH_ALL = f"""{LINE_CTES},
framed AS (
    SELECT book_id, line_no, chapter, text, lag(text) OVER near AS text_before, lead(text) OVER near AS text_after
    FROM chapters WINDOW near AS (PARTITION BY book_id, chapter ORDER BY line_no))
SELECT 'love+' || part AS search, framed.*
FROM framed JOIN (VALUES ('man'), ('woman')) parts(part) ON contains(text, 'love') AND contains(text, part)"""

KEYWORD_RATES_BY_BOOK = f"""{LINE_CTES}
SELECT book_id, keyword, count(*) FILTER (word = keyword) AS n, count(*) AS words, 10000 * n / words AS per_10000
FROM (SELECT book_id, word, unnest((SELECT list(keyword) FROM keywords)) AS keyword FROM tokens)
GROUP BY book_id, keyword"""

KEYWORD_COMPANION_WORDS = f"""{LINE_CTES},
found AS (SELECT DISTINCT book_id, line_no, keyword FROM tokens JOIN keywords ON word = keyword)
SELECT keyword, word, count(DISTINCT (book_id, line_no)) AS n FROM found JOIN content USING (book_id, line_no)
WHERE word NOT IN (keyword, 'thee', 'thy', 'thou')
GROUP BY keyword, word QUALIFY rank() OVER (PARTITION BY keyword ORDER BY n DESC) <= 20"""
