-- Path-safe slug of each distinct non-NULL date.
SELECT DISTINCT date, lower(regexp_replace(trim(date, ' '), '[^A-Za-z0-9_-]', '_', 'g')) AS date_slug
FROM articles WHERE date IS NOT NULL
