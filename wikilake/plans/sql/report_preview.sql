WITH usable AS (
  SELECT * FROM pageviews WHERE article IS NOT NULL AND views >= 0
), valid AS (
  SELECT *, CAST(timezone('UTC', hour) AS DATE) AS day FROM (
    SELECT *, row_number() OVER (PARTITION BY collector, hour, project, article, access, agent
                                 ORDER BY loaded_at DESC, views DESC) AS rn
    FROM usable) WHERE rn = 1
),
t AS (SELECT DISTINCT title FROM dump_pages WHERE title IS NOT NULL AND title <> '' ORDER BY title LIMIT 100),
v AS (SELECT replace(article, '_', ' ') AS title, sum(views) AS views FROM valid
      WHERE project = 'simple.wikipedia' AND day BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' GROUP BY 1),
canon AS (SELECT title, CASE WHEN lower(substr(t, 1, 9)) = 'category:'
            THEN 'Category:' || upper(substr(replace(substr(t, 10), '_', ' '), 1, 1)) || substr(replace(substr(t, 10), '_', ' '), 2)
            ELSE upper(substr(replace(t, '_', ' '), 1, 1)) || substr(replace(t, '_', ' '), 2) END AS category
          FROM (SELECT *, regexp_replace(category, '^\s+|\s+$', '', 'g') AS t FROM category_links
                WHERE category IS NOT NULL AND title IS NOT NULL)),
c AS (SELECT title, list_sort(list(DISTINCT category)) AS cats FROM canon GROUP BY title),
r AS (SELECT title, count(DISTINCT rev_id) AS n FROM revisions GROUP BY title),
j AS (SELECT t.title, CAST(v.views AS BIGINT) AS views, coalesce(c.cats, []::VARCHAR[]) AS cats, coalesce(r.n, 0) AS edits
      FROM t LEFT JOIN v ON v.title = t.title LEFT JOIN c ON c.title = t.title LEFT JOIN r ON r.title = t.title)
SELECT title, views, CASE WHEN cats IS NULL THEN 'None' ELSE '[' || array_to_string(list_transform(cats, lambda x:
  CASE WHEN contains(x, '''') AND NOT contains(x, '"') THEN '"' || replace(x, '\', '\\') || '"'
       ELSE '''' || replace(replace(x, '\', '\\'), '''', '\''') || '''' END), ', ') || ']' END AS categories_text, edits FROM j
