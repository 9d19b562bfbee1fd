-- Daily deposits, volume, weight, value and approvals per box and local day, over the reporting rows reduced to one per transaction (DuckDB).
SELECT name, CAST(ta_start_time_wib AS DATE) AS day, count(ta_id) AS deposits, sum(ta_uco_volume) AS uco_volume,
       sum(ta_uco_weight) AS uco_weight, sum(amount) AS amount, count(*) FILTER (WHERE uco_approved) AS approved
FROM e GROUP BY ALL
