"""DuckDB SQL equivalents of the plans in `shelfmine.plans.sentiment`."""

from shelfmine.corpora_sql import LINE_CTES

SENTIMENT_TOKENS = (
    f"{LINE_CTES} SELECT book_id, line_no, pos, sentiment, chapter, word FROM tagged"
)

SENTIMENT_BAR_TABLE = f"""{LINE_CTES}
SELECT sentiment, count(*) AS n, row_number() OVER (ORDER BY n, sentiment)::INT AS level
FROM tagged GROUP BY sentiment"""

CHAPTER_SENTIMENT_ARC = f"""{LINE_CTES}
SELECT book_id, chapter, count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'negative') AS negative, positive - negative AS net,
       sum(net) OVER (PARTITION BY book_id ORDER BY chapter)::BIGINT AS running_net
FROM (SELECT DISTINCT book_id, chapter FROM chapters) LEFT JOIN tagged USING (book_id, chapter)
GROUP BY book_id, chapter"""

SENTIMENT_TOP_WORDS = f"""{LINE_CTES}
SELECT sentiment, word, count(*) AS n, n / sum(n) OVER (PARTITION BY sentiment) AS share
FROM tagged GROUP BY sentiment, word QUALIFY rank() OVER (PARTITION BY sentiment ORDER BY n DESC) <= 10"""

NEGATED_SENTIMENT_WORDS = f"""{LINE_CTES},
negators AS (
    SELECT book_id, line_no, pos + 1 AS pos, word AS negator FROM tokens
    WHERE word IN ('not', 'no', 'never', 'without'))
SELECT word, sentiment, count(*) AS n, count(negator) AS negated
FROM tagged LEFT JOIN negators USING (book_id, line_no, pos)
WHERE sentiment IN ('positive', 'negative') GROUP BY ALL HAVING negated > 0"""

AUTHOR_EMOTION_PROFILE = f"""{LINE_CTES},
written AS (
    SELECT author_id, book_id, word, count(*) OVER (PARTITION BY author_id) AS total
    FROM content JOIN book_catalog USING (book_id) WHERE language = 'en')
SELECT author_id, sentiment, count(*) AS n, count(DISTINCT book_id) AS books, count(*) / max(total) AS rate
FROM written JOIN word_labels USING (word) GROUP BY author_id, sentiment"""
