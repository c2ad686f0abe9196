WITH raw AS (
  SELECT id, unnest(regexp_extract_all(revision.text, '(?i)\[\[\s*category\s*:([^|\]]*)(?:\|[^\]]*)?\]\]', 1)) AS name
  FROM dump_pages WHERE id IS NOT NULL AND revision.text IS NOT NULL),
clean AS (SELECT id, replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '_', ' ') AS n FROM raw),
txt AS (SELECT DISTINCT id, 'Category:' || upper(substr(n, 1, 1)) || substr(n, 2) AS category FROM clean WHERE n <> ''),
tbl AS (
  SELECT DISTINCT page_id AS id, CASE WHEN lower(substr(t, 1, 9)) = 'category:'
            THEN 'Category:' || upper(substr(replace(substr(t, 10), '_', ' '), 1, 1)) || substr(replace(substr(t, 10), '_', ' '), 2)
            ELSE upper(substr(replace(t, '_', ' '), 1, 1)) || substr(replace(t, '_', ' '), 2) END AS category
  FROM (SELECT *, regexp_replace(category, '^\s+|\s+$', '', 'g') AS t FROM category_links WHERE category IS NOT NULL)
  WHERE page_id IN (SELECT id FROM dump_pages WHERE id IS NOT NULL AND revision.text IS NOT NULL))
SELECT id, category, 'text_only' AS side FROM (SELECT * FROM txt EXCEPT SELECT * FROM tbl)
UNION ALL
SELECT id, category, 'table_only' AS side FROM (SELECT * FROM tbl EXCEPT SELECT * FROM txt)
