WITH canon AS (
  SELECT page_id, title, category AS raw_category, added_at, CASE WHEN lower(substr(t, 1, 9)) = 'category:'
            THEN 'Category:' || upper(substr(replace(substr(t, 10), '_', ' '), 1, 1)) || substr(replace(substr(t, 10), '_', ' '), 2)
            ELSE upper(substr(replace(t, '_', ' '), 1, 1)) || substr(replace(t, '_', ' '), 2) END AS category
  FROM (SELECT *, regexp_replace(category, '^\s+|\s+$', '', 'g') AS t FROM category_links WHERE category IS NOT NULL))
SELECT page_id, category, min(title) AS title, min(added_at) AS added_at, count(DISTINCT raw_category) AS variants
FROM canon GROUP BY page_id, category
