SELECT CAST(timezone('UTC', hour) AS DATE) AS day,
       CASE WHEN (epoch_us(loaded_at) - epoch_us(hour)) / 1e6 - 3600 <= 3600 THEN 'within_1h'
            WHEN (epoch_us(loaded_at) - epoch_us(hour)) / 1e6 - 3600 <= 86400 THEN 'within_1d'
            WHEN (epoch_us(loaded_at) - epoch_us(hour)) / 1e6 - 3600 <= 172800 THEN 'within_2d' ELSE 'later' END AS bucket,
       count(*) AS rows, CAST(coalesce(sum(CASE WHEN views >= 0 THEN views ELSE 0 END), 0) AS BIGINT) AS views
FROM pageviews GROUP BY 1, 2
