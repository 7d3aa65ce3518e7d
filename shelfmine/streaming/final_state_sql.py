"""DuckDB SQL for the expected result of each streaming job after all input has been processed."""

from shelfmine.corpora_sql import FILE_CTES, LINE_CTES

_UTC_DAY = "make_timestamp(epoch_us(fetched_at))::DATE"

STREAM_WORD_COUNTS = f"""{LINE_CTES}
SELECT word, count(*) AS n, min({_UTC_DAY}) AS first_day
FROM content WHERE word NOT IN ('thee', 'thy', 'thou') GROUP BY word"""

STREAM_BOOK_SENTIMENT = f"""{LINE_CTES}
SELECT book_id, title, count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'negative') AS negative, positive - negative AS net
FROM (SELECT DISTINCT book_id FROM book_lines) LEFT JOIN book_catalog USING (book_id)
LEFT JOIN (SELECT book_id, sentiment FROM content JOIN word_labels USING (word)) USING (book_id)
GROUP BY book_id, title"""

STREAM_QUOTE_WATCH = f"""{LINE_CTES}
SELECT {_UTC_DAY} AS day, keyword AS pattern, count(*) AS n, count(DISTINCT book_id) AS books
FROM lines JOIN keywords ON contains(text, keyword) GROUP BY ALL"""

STREAM_CHAPTER_OUTLINE = f"""{LINE_CTES}
SELECT book_id, chapter, first(text ORDER BY line_no) AS heading, min(line_no) AS first_line,
       max(line_no) AS last_line, count(*) AS line_count
FROM chapters GROUP BY ALL"""

STREAM_FILE_UPSERT = (
    f"{FILE_CTES} SELECT book_id, doc_id, issues, text FROM current_files"
)
