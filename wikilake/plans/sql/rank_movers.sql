WITH usable AS (
  SELECT * FROM pageviews WHERE article IS NOT NULL AND views >= 0
), valid AS (
  SELECT *, CAST(timezone('UTC', hour) AS DATE) AS day FROM (
    SELECT *, row_number() OVER (PARTITION BY collector, hour, project, article, access, agent
                                 ORDER BY loaded_at DESC, views DESC) AS rn
    FROM usable) WHERE rn = 1
), ranks AS (
  SELECT project, day, article,
         CAST(row_number() OVER (PARTITION BY project, day ORDER BY sum(views) DESC, article) AS INTEGER) AS rank
  FROM valid GROUP BY project, day, article
)
SELECT r.project, r.day, r.article, p.rank AS prev_rank, r.rank, CAST(p.rank - r.rank AS INTEGER) AS change
FROM ranks r JOIN ranks p ON p.project = r.project AND p.article = r.article AND p.day = r.day - 1
