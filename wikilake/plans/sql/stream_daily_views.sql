WITH usable AS (
  SELECT * FROM pageviews
  WHERE article IS NOT NULL AND views >= 0
    AND epoch(loaded_at) <= (floor(epoch(hour) / 86400) + 1) * 86400 + 48 * 3600
), valid AS (
  SELECT *, CAST(timezone('UTC', hour) AS DATE) AS day FROM (
    SELECT *, row_number() OVER (PARTITION BY collector, hour, project, article, access, agent
                                 ORDER BY loaded_at DESC, views DESC) AS rn
    FROM usable) WHERE rn = 1
)
SELECT project, article, day, CAST(sum(views) AS BIGINT) AS views FROM valid GROUP BY project, article, day
