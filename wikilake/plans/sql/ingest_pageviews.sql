WITH good AS (
  SELECT * FROM pageviews
  WHERE project IN (SELECT project FROM wiki_projects) AND article IS NOT NULL AND views >= 0)
SELECT hour, CAST(timezone('UTC', hour) AS DATE) AS day, project, article, access, agent, collector, views, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY collector, hour, project, article, access, agent
                                   ORDER BY loaded_at DESC, views DESC) AS rn FROM good)
WHERE rn = 1
