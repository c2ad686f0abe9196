WITH usable AS (
  SELECT * FROM pageviews WHERE article IS NOT NULL AND views >= 0
), valid AS (
  SELECT *, CAST(timezone('UTC', hour) AS DATE) AS day FROM (
    SELECT *, row_number() OVER (PARTITION BY collector, hour, project, article, access, agent
                                 ORDER BY loaded_at DESC, views DESC) AS rn
    FROM usable) WHERE rn = 1
), daily AS (SELECT project, article, day, sum(views) AS views FROM valid GROUP BY ALL)
SELECT a.project, a.article, a.day, CAST(sum(b.views) AS BIGINT) AS views_7d, CAST(count(*) AS INTEGER) AS days_7d
FROM daily a JOIN daily b ON a.project = b.project AND a.article = b.article AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.project, a.article, a.day
