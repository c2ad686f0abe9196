WITH revs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY rev_id) AS rn FROM revisions) WHERE rn = 1
), o AS (
  SELECT rev_id, page_id, sha1, user_name,
         row_number() OVER (PARTITION BY page_id ORDER BY rev_id) AS pos,
         lag(sha1) OVER (PARTITION BY page_id ORDER BY rev_id) AS prev_sha1
  FROM revs)
SELECT r.rev_id, r.page_id, e.rev_id AS restored_rev_id, CAST(r.pos - e.pos - 1 AS BIGINT) AS undone, r.user_name AS reverter
FROM o r JOIN o e ON e.page_id = r.page_id AND e.sha1 = r.sha1 AND e.rev_id < r.rev_id
WHERE r.sha1 IS NOT NULL AND (r.prev_sha1 IS NULL OR r.prev_sha1 <> r.sha1)
  AND e.rev_id = (SELECT max(x.rev_id) FROM o x WHERE x.page_id = r.page_id AND x.sha1 = r.sha1 AND x.rev_id < r.rev_id)
