WITH revs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY rev_id) AS rn FROM revisions) WHERE rn = 1
), canon AS (
  SELECT page_id, title, category AS raw_category, added_at, CASE WHEN lower(substr(t, 1, 9)) = 'category:'
            THEN 'Category:' || upper(substr(replace(substr(t, 10), '_', ' '), 1, 1)) || substr(replace(substr(t, 10), '_', ' '), 2)
            ELSE upper(substr(replace(t, '_', ' '), 1, 1)) || substr(replace(t, '_', ' '), 2) END AS category
  FROM (SELECT *, regexp_replace(category, '^\s+|\s+$', '', 'g') AS t FROM category_links WHERE category IS NOT NULL)),
l AS (SELECT DISTINCT page_id, category FROM canon),
r AS (SELECT * FROM revs WHERE ts IS NOT NULL AND year(timezone('UTC', ts)) = 2024)
SELECT l.category, count(DISTINCT l.page_id) AS pages, count(DISTINCT r.rev_id) AS edits, count(DISTINCT r.user_name) AS editors
FROM l LEFT JOIN r ON r.page_id = l.page_id GROUP BY l.category
