-- Category of every stored article, decided by its text: the smallest-priority
-- rule whose keyword occurs in the lower-cased text, else 'Unknown'.
WITH current_document AS (
    SELECT json_transform(document,
        '{"threat_categories":[{"category":"VARCHAR","keywords":["VARCHAR"]}]}') AS d
    FROM taxonomy
    WHERE version = (SELECT max(version) FROM taxonomy)
), categories AS (
    SELECT unnest(d.threat_categories) AS c, generate_subscripts(d.threat_categories, 1) AS category_pos
    FROM current_document
), entries AS (
    SELECT category_pos, c.category AS category,
           unnest(c.keywords) AS keyword, generate_subscripts(c.keywords, 1) AS keyword_pos
    FROM categories
), distinct_keywords AS (
    SELECT lower(keyword) AS keyword,
           min(category_pos * 1000000 + keyword_pos) AS first_place,
           arg_max(category, category_pos * 1000000 + keyword_pos) AS category
    FROM entries
    GROUP BY lower(keyword)
), rules AS (
    SELECT CAST(row_number() OVER (ORDER BY first_place) AS INTEGER) AS priority, keyword, category
    FROM distinct_keywords
), stored AS (
    SELECT any_value(title) AS title, any_value(text) AS text, any_value(subject) AS subject,
           any_value(date) AS date, row_hash
    FROM (SELECT *, sha256(concat_ws('||', title, text, subject, date)) AS row_hash FROM articles)
    GROUP BY row_hash
)
SELECT a.title, coalesce(arg_min(r.category, r.priority), 'Unknown') AS category, a.row_hash
FROM stored a LEFT JOIN rules r ON contains(lower(a.text), r.keyword)
GROUP BY a.row_hash, a.title
