"""DuckDB SQL reference queries for `shelfmine.plans.books`."""

from shelfmine.corpora_sql import FILE_CTES, LINE_CTES

CATALOG_SELECTION = f"{LINE_CTES} SELECT * FROM works"

READING_LIST_AUDIT = """
SELECT entry_id, title, (SELECT count(*) FROM book_catalog c WHERE c.title = r.title) AS exact_matches,
       CASE WHEN coalesce(title, '') = '' THEN 'blank'
            WHEN title IN (SELECT title FROM book_catalog
                           WHERE language = 'en' AND rights = 'public domain' AND has_text) THEN 'available'
            WHEN title IN (SELECT title FROM book_catalog) THEN 'unavailable'
            WHEN lower(trim(title, ' ' || chr(9)))
                 IN (SELECT lower(trim(title, ' ' || chr(9))) FROM book_catalog) THEN 'near_miss'
            ELSE 'unknown' END AS status
FROM reading_list r"""

TITLED_LINES = """
SELECT DISTINCT book_id, line_no, text, title FROM book_lines JOIN book_catalog USING (book_id)
WHERE text IS NOT NULL AND title IS NOT NULL"""

CHAPTER_LINES = (
    f"{LINE_CTES} SELECT book_id, line_no, chapter, document, text FROM chapters"
)

FILE_LINES = f"{FILE_CTES} SELECT * FROM file_lines"

FILE_MARKER_AUDIT = f"""{FILE_CTES},
started AS (
    SELECT *, min(line_no) FILTER (starts_with(text, '*** START OF')) OVER (PARTITION BY doc_id) AS start_line
    FROM file_lines),
markers AS (
    SELECT doc_id, start_line, count(*) AS line_count,
           min(line_no) FILTER (starts_with(text, '*** END OF') AND line_no > coalesce(start_line, -1)) AS end_line
    FROM started GROUP BY doc_id, start_line)
SELECT doc_id, coalesce(line_count, 0) AS line_count, start_line, end_line,
       CASE WHEN markers.line_count IS NULL THEN 'empty'
            WHEN start_line IS NOT NULL AND end_line IS NOT NULL THEN 'complete'
            WHEN end_line IS NOT NULL THEN 'no_header'
            WHEN start_line IS NOT NULL THEN 'no_footer'
            ELSE 'unmarked' END AS status
FROM book_files LEFT JOIN markers USING (doc_id)"""

TEXT_FOLDER_READ = "SELECT doc_id AS book, text, length(text) AS n_chars FROM book_files WHERE text <> ''"
