WITH revs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY rev_id) AS rn FROM revisions) WHERE rn = 1
)
SELECT user_name, bool_and(user_id IS NULL) AS anonymous, count(*) AS edits, count(DISTINCT page_id) AS pages,
       min(ts) AS first_edit, max(ts) AS last_edit, count(*) FILTER (WHERE minor) AS minor_edits
FROM revs WHERE user_name IS NOT NULL GROUP BY user_name
