WITH revs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY rev_id) AS rn FROM revisions) WHERE rn = 1
), d AS (
  SELECT id, max(revision.id) AS dump_rev_id FROM dump_pages
  WHERE id IS NOT NULL AND revision.id IS NOT NULL GROUP BY id)
SELECT d.id, d.dump_rev_id, max(r.rev_id) AS latest_rev_id, count(*) AS behind
FROM d JOIN revs r ON r.page_id = d.id AND r.rev_id > d.dump_rev_id
GROUP BY d.id, d.dump_rev_id
