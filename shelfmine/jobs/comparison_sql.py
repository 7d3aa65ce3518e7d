"""DuckDB SQL equivalents of the jobs in `shelfmine.jobs.comparison`."""

from shelfmine.corpora_sql import FILE_CTES, LINE_CTES

TITLE_COMPARISON_RUN = f"""{LINE_CTES}
SELECT title, word, count(*) AS n, n / sum(n) OVER () AS proportion FROM listed_words GROUP BY title, word"""

TEXT_FOLDER_STUDY_RUN = f"""{FILE_CTES}
SELECT doc_id AS book, word, count(*) AS n, n / sum(n) OVER () AS proportion
FROM story_words GROUP BY doc_id, word"""
