SELECT title, min(id) AS id FROM dump_pages
WHERE title IS NOT NULL AND title <> ''
  AND title NOT IN (SELECT replace(article, '_', ' ') FROM pageviews
                    WHERE project = 'en.wikipedia' AND article IS NOT NULL AND views > 0)
GROUP BY title
