"""DuckDB SQL equivalents of the jobs in `shelfmine.jobs.single_method`, except for random quote sampling."""

from shelfmine.corpora_sql import LINE_CTES, WORD_PATTERN_SQL
from shelfmine.operators.sentiment import LABELS

_LABEL_COLUMNS = ", ".join(
    f"count(*) FILTER (label = '{label}') AS {label}" for label in LABELS
)

CUSTOM_STOP_STUDY_RUN = rf"""{LINE_CTES},
written AS (
    SELECT book_id, unnest(found) AS token, generate_subscripts(found, 1) > 1 AS inside
    FROM (SELECT book_id, regexp_extract_all(text, {WORD_PATTERN_SQL}) AS found FROM lines)),
by_book AS (
    SELECT lower(token) AS word, count(*) AS tokens, count(*) FILTER (inside) AS inner_tokens,
           count(*) FILTER (inside AND regexp_matches(token, '^\p{{Lu}}')) AS capitalised
    FROM written WHERE lower(token) NOT IN (FROM stops) GROUP BY book_id, word),
totals AS (
    SELECT word, sum(if(gone, 0, tokens))::BIGINT AS n, sum(if(gone, tokens, 0))::BIGINT AS removed
    FROM (SELECT *, word IN ('thee', 'thy', 'thou', 'project', 'gutenberg', 'chapter')
                    OR inner_tokens >= 5 AND 10 * capitalised >= 9 * inner_tokens AS gone FROM by_book)
    GROUP BY word)
SELECT *, if(n > 240, 'black', 'gray') AS color,
       if(n > 240, row_number() OVER (PARTITION BY n > 240 ORDER BY n, word), NULL)::INT AS level
FROM totals"""

SENTIMENT_SUMMARY_RUN = f"""{LINE_CTES}
SELECT 'emotion_lexicon' AS lexicon, {_LABEL_COLUMNS}, positive - negative AS sentiment
FROM (SELECT sentiment AS label FROM tagged)"""

PHRASE_STUDY_RUN = f"""{LINE_CTES},
weights AS (
    SELECT book_id, bigram, count(*) AS n, n / sum(n) OVER (PARTITION BY book_id) AS tf,
           ln(count(DISTINCT book_id) OVER () / count(*) OVER (PARTITION BY bigram)) AS idf
    FROM bigrams GROUP BY book_id, bigram)
SELECT *, tf * idf AS tf_idf FROM weights"""
