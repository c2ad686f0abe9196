WITH revs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY rev_id) AS rn FROM revisions) WHERE rn = 1
)
SELECT r.rev_id, r.page_id, r.size_bytes,
       CASE WHEN r.parent_id = 0 THEN r.size_bytes ELSE r.size_bytes - p.size_bytes END AS delta
FROM revs r LEFT JOIN revs p ON p.rev_id = r.parent_id AND r.parent_id <> 0
