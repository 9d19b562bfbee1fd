-- Daily deposits, volume, active boxes and active users per box region (DuckDB).
SELECT region, CAST(ta_start_time_wib AS DATE) AS day, count(*) AS deposits, sum(ta_uco_volume) AS uco_volume,
       count(DISTINCT name) AS boxes, count(DISTINCT username) AS users
FROM e GROUP BY ALL
