WITH canon AS (
  SELECT page_id, title, category AS raw_category, added_at, CASE WHEN lower(substr(t, 1, 9)) = 'category:'
            THEN 'Category:' || upper(substr(replace(substr(t, 10), '_', ' '), 1, 1)) || substr(replace(substr(t, 10), '_', ' '), 2)
            ELSE upper(substr(replace(t, '_', ' '), 1, 1)) || substr(replace(t, '_', ' '), 2) END AS category
  FROM (SELECT *, regexp_replace(category, '^\s+|\s+$', '', 'g') AS t FROM category_links WHERE category IS NOT NULL)), usable AS (
  SELECT * FROM pageviews WHERE article IS NOT NULL AND views >= 0
), valid AS (
  SELECT *, CAST(timezone('UTC', hour) AS DATE) AS day FROM (
    SELECT *, row_number() OVER (PARTITION BY collector, hour, project, article, access, agent
                                 ORDER BY loaded_at DESC, views DESC) AS rn
    FROM usable) WHERE rn = 1
),
l AS (SELECT DISTINCT category, title FROM canon WHERE title IS NOT NULL),
v AS (SELECT replace(article, '_', ' ') AS title, sum(views) AS views FROM valid
      WHERE project = 'en.wikipedia' AND day BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' GROUP BY 1)
SELECT l.category, count(*) AS pages, CAST(coalesce(sum(v.views), 0) AS BIGINT) AS views
FROM l LEFT JOIN v ON v.title = l.title GROUP BY l.category
