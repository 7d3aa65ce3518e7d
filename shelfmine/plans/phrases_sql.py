"""DuckDB SQL equivalents of the plans in `shelfmine.plans.phrases`."""

from shelfmine.corpora_sql import LINE_CTES

LINE_NGRAMS = f"""{LINE_CTES}
SELECT book_id, line_no, 2 AS size, pos, word1 || ' ' || word2 AS ngram, word1, word2, NULL AS word3
FROM runs WHERE word2 IS NOT NULL
UNION ALL
SELECT book_id, line_no, 3, pos, word1 || ' ' || word2 || ' ' || word3, word1, word2, word3
FROM runs WHERE word3 IS NOT NULL"""

RAW_BIGRAM_COUNTS = f"""{LINE_CTES}
SELECT word1 || ' ' || word2 AS bigram, count(*) AS n FROM runs WHERE word2 IS NOT NULL GROUP BY ALL"""

BIGRAM_COUNTS = (
    f"{LINE_CTES} SELECT word1, word2, count(*) AS n FROM bigrams GROUP BY ALL"
)

TRIGRAM_COUNTS = (
    f"{LINE_CTES} SELECT word1, word2, word3, count(*) AS n FROM trigrams GROUP BY ALL"
)

CROSS_LINE_BIGRAM_COUNTS = f"""{LINE_CTES},
pairs AS (
    SELECT word AS word1, lead(word) OVER book AS word2, lead(line_no) OVER book <> line_no AS across
    FROM tokens WINDOW book AS (PARTITION BY book_id ORDER BY line_no, pos))
SELECT word1, word2, count(*) AS n, count(*) FILTER (across) AS n_across FROM pairs
WHERE word1 NOT IN ('thou', 'walt') AND word2 <> 'thou'
  AND word1 NOT IN (FROM stops) AND word2 NOT IN (FROM stops)
GROUP BY ALL"""

BIGRAM_COLLOCATIONS = f"""{LINE_CTES}
SELECT word1, word2, count(*) AS n,
       n * sum(n) OVER () / (sum(n) OVER (PARTITION BY word1) * sum(n) OVER (PARTITION BY word2)) AS lift
FROM bigrams GROUP BY word1, word2 QUALIFY n >= 5"""
