-- Share of each local day's collected volume that comes from volume partners, over the reporting rows reduced to one per transaction (DuckDB).
SELECT CAST(ta_start_time_wib AS DATE) AS day, sum(ta_uco_volume) AS uco_volume,
       coalesce(sum(ta_uco_volume) FILTER (WHERE vp_status = 'Yes'), 0) AS vp_volume,
       CASE WHEN sum(ta_uco_volume) <> 0 THEN coalesce(sum(ta_uco_volume) FILTER (WHERE vp_status = 'Yes'), 0) / sum(ta_uco_volume) END AS share
FROM e GROUP BY ALL
