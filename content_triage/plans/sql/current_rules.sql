-- Ranked, de-duplicated keyword rules of the highest taxonomy version.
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
)
SELECT priority, keyword, category FROM rules
