WITH usable AS (
  SELECT * FROM pageviews WHERE article IS NOT NULL AND views >= 0
), valid AS (
  SELECT *, CAST(timezone('UTC', hour) AS DATE) AS day FROM (
    SELECT *, row_number() OVER (PARTITION BY collector, hour, project, article, access, agent
                                 ORDER BY loaded_at DESC, views DESC) AS rn
    FROM usable) WHERE rn = 1
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sum(views) DESC, article) AS INTEGER) AS rank, article, CAST(sum(views) AS BIGINT) AS views
  FROM valid WHERE project = 'en.wikipedia' AND day = DATE '2024-12-01' GROUP BY article)
WHERE rank <= 1000
