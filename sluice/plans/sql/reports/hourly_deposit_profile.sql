-- Deposit load by local hour of day per box region, over the reporting rows reduced to one per transaction (DuckDB).
SELECT region, CAST(hour(ta_start_time_wib) AS INTEGER) AS hour, count(*) AS deposits,
       count(DISTINCT CAST(ta_start_time_wib AS DATE)) AS days, sum(ta_uco_volume) AS uco_volume
FROM e WHERE ta_start_time_wib IS NOT NULL GROUP BY ALL
