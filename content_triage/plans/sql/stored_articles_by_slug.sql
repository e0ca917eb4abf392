-- One row per article fingerprint, partitioned by a readable slug of its date
-- (an empty slug reads back as NULL).
WITH stored AS (
    SELECT any_value(title) AS title, any_value(text) AS text, any_value(subject) AS subject,
           any_value(date) AS date, row_hash
    FROM (SELECT *, sha256(concat_ws('||', title, text, subject, date)) AS row_hash FROM articles)
    GROUP BY row_hash
)
SELECT title, text, subject, date, row_hash,
       nullif(lower(regexp_replace(trim(date, ' '), '[^A-Za-z0-9_-]', '_', 'g')), '') AS date_key
FROM stored
