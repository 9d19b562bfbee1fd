-- Deposits that overlap others of the same box, or of the same user at another box, by comparing all pairs (DuckDB).
SELECT a.ta_id, a.box_id, a.user_id, a.ta_start_time, a.ta_end_time,
       count(*) FILTER (b.box_id = a.box_id) AS same_box,
       count(*) FILTER (b.user_id = a.user_id AND b.box_id <> a.box_id) AS same_user
FROM stg_transaction a
JOIN stg_transaction b ON a.ta_id <> b.ta_id AND a.ta_start_time < b.ta_end_time AND b.ta_start_time < a.ta_end_time
WHERE a.ta_start_time < a.ta_end_time AND b.ta_start_time < b.ta_end_time
GROUP BY ALL
HAVING same_box > 0 OR same_user > 0
