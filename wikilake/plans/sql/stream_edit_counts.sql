WITH revs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY rev_id) AS rn FROM revisions) WHERE rn = 1
)
SELECT page_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS edits, count(DISTINCT user_name) AS editors,
       count(*) FILTER (WHERE user_id = 2) AS bot_edits
FROM revs WHERE ts IS NOT NULL GROUP BY 1, 2
