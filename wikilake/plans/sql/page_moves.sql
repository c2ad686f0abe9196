WITH revs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY rev_id) AS rn FROM revisions) WHERE rn = 1
)
SELECT page_id, list_sort(list(DISTINCT title)) AS titles, arg_max(title, rev_id) AS current
FROM revs GROUP BY page_id HAVING count(DISTINCT title) >= 2
