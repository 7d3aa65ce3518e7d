"""DuckDB SQL equivalents of the plans in `shelfmine.plans.charts`."""

from shelfmine.corpora_sql import FILE_CTES, LINE_CTES

_BAR_CHART_TEMPLATE = """
SELECT word, count(*) AS n, row_number() OVER (ORDER BY n, word)::INT AS level
FROM {words} GROUP BY word HAVING n > {threshold}"""

_WORD_CLOUD_TEMPLATE = """
SELECT word, count(*) AS n, if(n > {threshold}, 'black', 'gray') AS color FROM {words} GROUP BY word"""

_TOP_SHARES_TEMPLATE = """,
top AS (
    SELECT {panel}, word, count(*) AS n, n / sum(n) OVER () AS proportion
    FROM {words} GROUP BY {panel}, word QUALIFY rank() OVER (ORDER BY n DESC) <= 5),
axis AS (SELECT word, row_number() OVER (ORDER BY median(n), word)::INT AS level FROM top GROUP BY word)
SELECT * FROM top JOIN axis USING (word)"""

WORD_BAR_TABLE = LINE_CTES + _BAR_CHART_TEMPLATE.format(
    words="chapter_words", threshold=88
)
TITLE_WORD_BAR_TABLE = LINE_CTES + _BAR_CHART_TEMPLATE.format(
    words="listed_words", threshold=240
)
FILE_WORD_BAR_TABLE = FILE_CTES + _BAR_CHART_TEMPLATE.format(
    words="story_words", threshold=170
)

CHAPTER_WORD_CLOUD_TABLE = LINE_CTES + _WORD_CLOUD_TEMPLATE.format(
    words="chapter_words", threshold=140
)
WORD_CLOUD_TABLE = LINE_CTES + _WORD_CLOUD_TEMPLATE.format(
    words="listed_words", threshold=240
)
FILE_WORD_CLOUD_TABLE = FILE_CTES + _WORD_CLOUD_TEMPLATE.format(
    words="story_words", threshold=170
)

TOP_TITLE_WORD_SHARES = LINE_CTES + _TOP_SHARES_TEMPLATE.format(
    words="listed_words", panel="title"
)
TOP_FILE_WORD_SHARES = FILE_CTES + _TOP_SHARES_TEMPLATE.format(
    words="story_words", panel="doc_id"
)

TOP_WORDS_PER_BOOK = f"""{LINE_CTES},
top AS (
    SELECT book_id, word, count(*) AS n, n / sum(n) OVER (PARTITION BY book_id) AS proportion
    FROM content GROUP BY book_id, word QUALIFY rank() OVER (PARTITION BY book_id ORDER BY n DESC) <= 5)
SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY n, word)::INT AS level FROM top"""
