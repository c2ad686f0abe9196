WITH revs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY rev_id) AS rn FROM revisions) WHERE rn = 1
)
SELECT CAST(date_trunc('month', CAST(timezone('UTC', ts) AS DATE)) AS DATE) AS month, count(*) AS edits,
       count(*) FILTER (WHERE user_id = 2) AS bot, count(*) FILTER (WHERE user_id IS NULL) AS anonymous,
       count(*) FILTER (WHERE user_id IS NOT NULL AND user_id <> 2) AS registered,
       count(DISTINCT user_name) AS editors, count(*) FILTER (WHERE parent_id = 0) AS new_pages
FROM revs WHERE ts IS NOT NULL GROUP BY 1
