WITH revs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY rev_id) AS rn FROM revisions) WHERE rn = 1
), t AS (SELECT DISTINCT title FROM dump_pages WHERE title IS NOT NULL AND title <> ''),
n AS (SELECT title, count(*) AS n FROM revs GROUP BY title)
SELECT t.title, coalesce(n.n, 0) AS edits FROM t LEFT JOIN n ON n.title = t.title
