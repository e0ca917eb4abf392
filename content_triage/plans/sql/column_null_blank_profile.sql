-- NULLs and space-only values of each article column.
SELECT 'title' AS column_name, count(*) AS rows, count(*) FILTER (WHERE title IS NULL) AS nulls,
       count(*) FILTER (WHERE trim(title, ' ') = '') AS blanks FROM articles
UNION ALL
SELECT 'text', count(*), count(*) FILTER (WHERE text IS NULL), count(*) FILTER (WHERE trim(text, ' ') = '') FROM articles
UNION ALL
SELECT 'subject', count(*), count(*) FILTER (WHERE subject IS NULL), count(*) FILTER (WHERE trim(subject, ' ') = '') FROM articles
UNION ALL
SELECT 'date', count(*), count(*) FILTER (WHERE date IS NULL), count(*) FILTER (WHERE trim(date, ' ') = '') FROM articles
