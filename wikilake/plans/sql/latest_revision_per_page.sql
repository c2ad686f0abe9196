WITH revs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY rev_id) AS rn FROM revisions) WHERE rn = 1
), last AS (SELECT page_id, max(rev_id) AS rev_id, count(*) AS revisions FROM revs GROUP BY page_id)
SELECT l.page_id, l.rev_id, r.title, r.ts, r.user_name, r.size_bytes, l.revisions
FROM last l JOIN revs r ON r.rev_id = l.rev_id
