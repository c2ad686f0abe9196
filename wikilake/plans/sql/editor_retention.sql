WITH months AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month
  FROM revisions WHERE user_id IS NOT NULL AND ts IS NOT NULL
), first AS (
  SELECT user_id, min(month) AS cohort FROM months GROUP BY user_id
), sizes AS (
  SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort
)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INT) AS months_later, count(*) AS active, cohort_size,
       count(*) / cohort_size AS share
FROM months JOIN first USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size
