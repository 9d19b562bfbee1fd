-- The ten boxes that collected the most oil, over the reporting rows reduced to one per transaction (DuckDB).
SELECT CAST(row_number() OVER (ORDER BY uco_volume DESC, name) AS INTEGER) AS rank, name, uco_volume
FROM (SELECT name, sum(ta_uco_volume) AS uco_volume FROM e WHERE name IS NOT NULL GROUP BY name HAVING sum(ta_uco_volume) IS NOT NULL)
ORDER BY uco_volume DESC, name LIMIT 10
