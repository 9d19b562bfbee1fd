-- Deposits and volume by app brand and box brand, over the reporting rows reduced to one per transaction (DuckDB).
SELECT user_type_apps, box_brand_partner, count(*) AS deposits, sum(ta_uco_volume) AS uco_volume FROM e GROUP BY ALL
