WITH usable AS (
  SELECT * FROM pageviews WHERE article IS NOT NULL AND views >= 0
), valid AS (
  SELECT *, CAST(timezone('UTC', hour) AS DATE) AS day FROM (
    SELECT *, row_number() OVER (PARTITION BY collector, hour, project, article, access, agent
                                 ORDER BY loaded_at DESC, views DESC) AS rn
    FROM usable) WHERE rn = 1
), daily AS (SELECT project, article, day, sum(views) AS views FROM valid GROUP BY ALL),
first AS (SELECT min(CAST(timezone('UTC', hour) AS DATE)) AS d FROM pageviews),
based AS (
  SELECT a.project, a.article, a.day, CAST(a.views AS BIGINT) AS views,
         coalesce((SELECT sum(b.views) FROM daily b WHERE b.project = a.project AND b.article = a.article
                   AND b.day BETWEEN a.day - 7 AND a.day - 1), 0) / 7.0 AS base
  FROM daily a)
SELECT project, article, day, views, CAST(base AS DOUBLE) AS base FROM based, first
WHERE day - 7 >= first.d AND views >= 100 AND views >= 5 * base
