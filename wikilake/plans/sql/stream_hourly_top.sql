WITH usable AS (
  SELECT * FROM pageviews
  WHERE article IS NOT NULL AND views >= 0 AND epoch(loaded_at) <= epoch(hour) + 3600 + 6 * 3600
), valid AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY collector, hour, project, article, access, agent
                                 ORDER BY loaded_at DESC, views DESC) AS rn
    FROM usable) WHERE rn = 1
), per AS (SELECT project, hour, article, sum(views) AS views FROM valid GROUP BY ALL)
SELECT project, hour, rank, article, views FROM (
  SELECT project, hour, article, CAST(views AS BIGINT) AS views,
         CAST(row_number() OVER (PARTITION BY project, hour ORDER BY views DESC, article) AS INTEGER) AS rank
  FROM per) WHERE rank <= 10
