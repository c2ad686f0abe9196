WITH usable AS (
  SELECT * FROM pageviews WHERE article IS NOT NULL AND views >= 0
), valid AS (
  SELECT *, CAST(timezone('UTC', hour) AS DATE) AS day FROM (
    SELECT *, row_number() OVER (PARTITION BY collector, hour, project, article, access, agent
                                 ORDER BY loaded_at DESC, views DESC) AS rn
    FROM usable) WHERE rn = 1
), top AS (
  SELECT * FROM (
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY sum(views) DESC, article) AS INTEGER) AS rank,
           article, CAST(sum(views) AS BIGINT) AS views
    FROM valid WHERE project = 'en.wikipedia' AND day BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
    GROUP BY day, article)
  WHERE rank <= 1000)
SELECT day, rank, replace(article, '_', ' ') AS title, views FROM top
WHERE replace(article, '_', ' ') IN (SELECT title FROM dump_pages WHERE title IS NOT NULL)
