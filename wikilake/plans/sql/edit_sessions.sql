WITH revs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY rev_id) AS rn FROM revisions) WHERE rn = 1
), o AS (
  SELECT *, lag(ts) OVER (PARTITION BY user_name ORDER BY ts, rev_id) AS prev_ts FROM revs
  WHERE ts IS NOT NULL AND user_name IS NOT NULL),
s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 3600000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_name ORDER BY ts, rev_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM o)
SELECT user_name, CAST(session AS INTEGER) AS session, min(ts) AS start, max(ts) AS "end", count(*) AS edits,
       count(DISTINCT page_id) AS pages
FROM s GROUP BY user_name, session
