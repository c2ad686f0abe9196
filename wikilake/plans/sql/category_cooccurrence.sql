WITH canon AS (
  SELECT page_id, title, category AS raw_category, added_at, CASE WHEN lower(substr(t, 1, 9)) = 'category:'
            THEN 'Category:' || upper(substr(replace(substr(t, 10), '_', ' '), 1, 1)) || substr(replace(substr(t, 10), '_', ' '), 2)
            ELSE upper(substr(replace(t, '_', ' '), 1, 1)) || substr(replace(t, '_', ' '), 2) END AS category
  FROM (SELECT *, regexp_replace(category, '^\s+|\s+$', '', 'g') AS t FROM category_links WHERE category IS NOT NULL)), m AS (SELECT DISTINCT page_id, category FROM canon)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS shared
FROM m a JOIN m b ON a.page_id = b.page_id AND a.category < b.category
GROUP BY 1, 2 HAVING count(*) >= 2
