WITH revs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY rev_id) AS rn FROM revisions) WHERE rn = 1
), firsts AS (SELECT page_id, min(rev_id) AS first_rev FROM revs GROUP BY page_id)
SELECT r.rev_id, r.page_id, r.title, r.parent_id, r.ts, r.user_id, r.user_name, r.comment, r.minor, r.size_bytes, r.sha1,
       CASE WHEN r.parent_id = 0 THEN r.rev_id = f.first_rev
            ELSE EXISTS (SELECT 1 FROM revs p WHERE p.page_id = r.page_id AND p.rev_id = r.parent_id AND p.rev_id < r.rev_id) END
         AS parent_ok,
       r.ts IS NOT NULL AS has_ts
FROM revs r JOIN firsts f ON f.page_id = r.page_id
