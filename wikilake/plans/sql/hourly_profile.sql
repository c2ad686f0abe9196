WITH usable AS (
  SELECT * FROM pageviews WHERE article IS NOT NULL AND views >= 0
), valid AS (
  SELECT *, CAST(timezone('UTC', hour) AS DATE) AS day FROM (
    SELECT *, row_number() OVER (PARTITION BY collector, hour, project, article, access, agent
                                 ORDER BY loaded_at DESC, views DESC) AS rn
    FROM usable) WHERE rn = 1
)
SELECT project, access, CAST(hour(timezone('UTC', hour)) AS INTEGER) AS hour_of_day, CAST(sum(views) AS BIGINT) AS views,
       sum(views) / (SELECT count(DISTINCT CAST(timezone('UTC', hour) AS DATE)) FROM pageviews) AS avg_views
FROM valid GROUP BY 1, 2, 3
