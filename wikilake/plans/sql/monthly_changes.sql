WITH revs AS (
  SELECT *, ts >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AS inside
  FROM (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY rev_id) AS rn FROM revisions)
  WHERE rn = 1 AND ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_id, inside ORDER BY ts DESC, rev_id DESC) AS k FROM revs)
  WHERE k = 1
), counts AS (
  SELECT page_id, count(*) AS edits, count(DISTINCT user_name) AS editors FROM revs WHERE inside GROUP BY page_id
)
SELECT a.page_id, b.page_id IS NULL AS created, b.title AS title_before, a.title AS title_after, c.edits, c.editors,
       a.size_bytes - CASE WHEN b.page_id IS NULL THEN 0 ELSE b.size_bytes END AS size_change,
       coalesce(a.sha1 = b.sha1, false) AS restored
FROM last a JOIN counts c ON c.page_id = a.page_id LEFT JOIN last b ON b.page_id = a.page_id AND NOT b.inside
WHERE a.inside
