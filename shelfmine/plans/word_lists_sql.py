"""DuckDB SQL equivalents of the plans in `shelfmine.plans.word_lists`."""

from shelfmine.corpora_sql import LINE_CTES

STOP_LIST_LOAD = f"""{LINE_CTES}
SELECT word, count(DISTINCT lexicon) AS lists, (SELECT count(*) FROM tokens t WHERE t.word = s.word) AS removed
FROM stop_words s WHERE word <> '' GROUP BY word"""

LEXICON_LOAD = f"""{LINE_CTES},
judged AS (
    SELECT *, coalesce(word <> '' AND flag IN (0, 1), false) AS usable, word IN (SELECT word FROM tokens) AS used
    FROM emotion_lexicon)
SELECT sentiment, count(DISTINCT word) FILTER (usable AND flag = 1) AS entries,
       count(DISTINCT word) FILTER (usable AND flag = 1 AND used) AS seen, count(*) FILTER (NOT usable) AS rejected
FROM judged GROUP BY sentiment"""
