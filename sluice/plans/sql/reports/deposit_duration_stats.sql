-- Count, median, 90th percentile, least and greatest deposit duration per box (DuckDB).
SELECT name, count(duration_minute) AS deposits, quantile_cont(duration_minute, 0.5) AS median_minutes,
       quantile_cont(duration_minute, 0.9) AS p90_minutes, min(duration_minute) AS min_minutes, max(duration_minute) AS max_minutes
FROM e WHERE duration_minute IS NOT NULL GROUP BY name
