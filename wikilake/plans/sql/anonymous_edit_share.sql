WITH revs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY rev_id) AS rn FROM revisions) WHERE rn = 1
)
SELECT page_id, count(*) AS edits,
       CAST(count(*) FILTER (WHERE user_id IS NULL AND user_name IS NOT NULL) AS DOUBLE) / count(*) AS anon_share,
       CAST(count(*) FILTER (WHERE user_id = 2) AS DOUBLE) / count(*) AS bot_share
FROM revs GROUP BY page_id
