"""DuckDB reference queries for the jobs in `shelfmine.jobs.book_study`."""

from shelfmine.corpora_sql import LINE_CTES

BOOK_STUDY_RUN = f"""{LINE_CTES},
word_facts AS (
    SELECT book_id, sum(n) AS words, first(word ORDER BY n DESC, word) AS top_word
    FROM (SELECT book_id, word, count(*) AS n FROM chapter_words GROUP BY ALL) GROUP BY book_id),
bigram_facts AS (
    SELECT book_id, first(bigram ORDER BY n DESC, bigram) AS top_bigram
    FROM (SELECT book_id, bigram, count(*) AS n FROM bigrams GROUP BY ALL) GROUP BY book_id),
moods AS (
    SELECT book_id, count(*) FILTER (sentiment = 'positive') - count(*) FILTER (sentiment = 'negative') AS net
    FROM tagged GROUP BY book_id)
SELECT book_id, last_chapter AS chapters, coalesce(words, 0)::BIGINT AS words, top_word, top_bigram,
       coalesce(net, 0) AS net_sentiment
FROM (SELECT book_id, max(chapter) AS last_chapter FROM chapters GROUP BY book_id)
LEFT JOIN word_facts USING (book_id) LEFT JOIN bigram_facts USING (book_id) LEFT JOIN moods USING (book_id)"""

STUDY_REPORT_RUN = f"""{LINE_CTES}
SELECT 'word' AS section, word AS item, count(*) AS n FROM chapter_words GROUP BY word HAVING n > 88
UNION ALL
SELECT 'sentiment', sentiment, count(*) FROM tagged GROUP BY sentiment
UNION ALL
SELECT 'quote', keyword, count(text) FROM keywords LEFT JOIN chapters ON contains(text, keyword)
WHERE keyword <> 'sex' GROUP BY keyword
UNION ALL
(SELECT 'bigram', bigram, count(*) FROM bigrams GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL
(SELECT 'trigram', bigram || ' ' || word3, count(*) FROM trigrams GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)"""
