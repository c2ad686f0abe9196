WITH usable AS (
  SELECT * FROM pageviews WHERE article IS NOT NULL AND views >= 0
), valid AS (
  SELECT *, CAST(timezone('UTC', hour) AS DATE) AS day FROM (
    SELECT *, row_number() OVER (PARTITION BY collector, hour, project, article, access, agent
                                 ORDER BY loaded_at DESC, views DESC) AS rn
    FROM usable) WHERE rn = 1
), sums AS (
  SELECT project, access, day, article, sum(views) AS views FROM valid GROUP BY ALL
  UNION ALL
  SELECT project, 'all-access', day, article, sum(views) FROM valid GROUP BY project, day, article
)
SELECT project, access, day, rank, article, views FROM (
  SELECT project, access, day, article, CAST(views AS BIGINT) AS views,
         CAST(row_number() OVER (PARTITION BY project, access, day ORDER BY views DESC, article) AS INTEGER) AS rank
  FROM sums) WHERE rank <= 100
