-- Articles stored from the first delivery plus the unseen fingerprints of the later one.
WITH first_delivery AS (
    SELECT any_value(title) AS title, any_value(text) AS text, any_value(subject) AS subject,
           any_value(date) AS date, row_hash
    FROM (SELECT *, sha256(concat_ws('||', title, text, subject, date)) AS row_hash FROM articles)
    GROUP BY row_hash
), second_delivery AS (
    SELECT any_value(title) AS title, any_value(text) AS text, any_value(subject) AS subject,
           any_value(date) AS date, row_hash
    FROM (SELECT *, sha256(concat_ws('||', title, text, subject, date)) AS row_hash FROM article_updates)
    GROUP BY row_hash
), stored AS (
    SELECT * FROM first_delivery
    UNION ALL
    SELECT * FROM second_delivery WHERE row_hash NOT IN (SELECT row_hash FROM first_delivery)
)
SELECT title, text, subject, date, row_hash, sha256(date) AS date_key FROM stored
