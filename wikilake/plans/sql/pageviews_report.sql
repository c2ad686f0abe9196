WITH usable AS (
  SELECT * FROM pageviews WHERE article IS NOT NULL AND views >= 0
), valid AS (
  SELECT *, CAST(timezone('UTC', hour) AS DATE) AS day FROM (
    SELECT *, row_number() OVER (PARTITION BY collector, hour, project, article, access, agent
                                 ORDER BY loaded_at DESC, views DESC) AS rn
    FROM usable) WHERE rn = 1
), per_title AS (
  SELECT replace(article, '_', ' ') AS title, sum(views) AS views FROM valid
  WHERE project = 'simple.wikipedia' AND day BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' GROUP BY 1)
SELECT t.title, CAST(p.views AS BIGINT) AS views
FROM (SELECT DISTINCT title FROM dump_pages WHERE title IS NOT NULL AND title <> '') t
LEFT JOIN per_title p ON p.title = t.title
