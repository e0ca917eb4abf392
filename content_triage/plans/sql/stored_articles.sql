-- One row per article fingerprint, with the SHA-256 of its date as partition key.
WITH stored AS (
    SELECT any_value(title) AS title, any_value(text) AS text, any_value(subject) AS subject,
           any_value(date) AS date, row_hash
    FROM (SELECT *, sha256(concat_ws('||', title, text, subject, date)) AS row_hash FROM articles)
    GROUP BY row_hash
)
SELECT title, text, subject, date, row_hash, sha256(date) AS date_key FROM stored
