WITH revs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY rev_id) AS rn FROM revisions) WHERE rn = 1
), r AS (
  SELECT * FROM revs WHERE ts IS NOT NULL AND user_id IS NOT NULL AND user_name IS NOT NULL
    AND CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
per AS (
  SELECT user_id, arg_max(user_name, (ts, rev_id)) AS user_name, count(*) AS edits, count(DISTINCT page_id) AS pages
  FROM r GROUP BY user_id)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY edits DESC, user_id) AS INTEGER) AS rank, user_id, user_name, edits, pages FROM per)
WHERE rank <= 100
