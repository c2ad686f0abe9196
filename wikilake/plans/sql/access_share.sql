WITH usable AS (
  SELECT * FROM pageviews WHERE article IS NOT NULL AND views >= 0
), valid AS (
  SELECT *, CAST(timezone('UTC', hour) AS DATE) AS day FROM (
    SELECT *, row_number() OVER (PARTITION BY collector, hour, project, article, access, agent
                                 ORDER BY loaded_at DESC, views DESC) AS rn
    FROM usable) WHERE rn = 1
)
SELECT project, article, CAST(sum(views) AS BIGINT) AS views,
       sum(CASE WHEN access IN ('mobile-web', 'mobile-app') THEN views ELSE 0 END) / sum(views) AS mobile_share
FROM valid GROUP BY project, article HAVING sum(views) > 0
