SELECT id, title, rev_id, "timestamp" FROM (
  SELECT id, title, revision.id AS rev_id, revision."timestamp" AS "timestamp",
         row_number() OVER (PARTITION BY id ORDER BY revision.id DESC NULLS LAST, title IS NULL, title,
                                                     revision."timestamp" IS NULL, revision."timestamp") AS rn
  FROM dump_pages WHERE id IS NOT NULL)
WHERE rn = 1
