-- Fingerprints that occur on more than one delivered row.
SELECT row_hash, count(*) AS copies,
       count(DISTINCT [coalesce(title, chr(0)), coalesce(text, chr(0)), coalesce(subject, chr(0)), coalesce(date, chr(0))]) AS distinct_rows
FROM (SELECT *, sha256(concat_ws('||', title, text, subject, date)) AS row_hash FROM articles)
GROUP BY row_hash HAVING count(*) > 1
