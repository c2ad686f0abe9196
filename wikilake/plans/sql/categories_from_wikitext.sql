WITH raw AS (
  SELECT id, title, unnest(regexp_extract_all(revision.text, '(?i)\[\[\s*category\s*:([^|\]]*)(?:\|[^\]]*)?\]\]', 1)) AS name
  FROM dump_pages WHERE id IS NOT NULL AND title IS NOT NULL AND revision.text IS NOT NULL),
clean AS (SELECT id, title, replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '_', ' ') AS n FROM raw)
SELECT DISTINCT id, title, 'Category:' || upper(substr(n, 1, 1)) || substr(n, 2) AS category FROM clean WHERE n <> ''
