WITH usable AS (
  SELECT * FROM pageviews WHERE article IS NOT NULL AND views >= 0
), valid AS (
  SELECT *, CAST(timezone('UTC', hour) AS DATE) AS day FROM (
    SELECT *, row_number() OVER (PARTITION BY collector, hour, project, article, access, agent
                                 ORDER BY loaded_at DESC, views DESC) AS rn
    FROM usable) WHERE rn = 1
)
SELECT project, replace(article, '_', ' ') AS title, CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(sum(views) AS BIGINT) AS views, count(DISTINCT article) AS articles
FROM valid GROUP BY 1, 2, 3
