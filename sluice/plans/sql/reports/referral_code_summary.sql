-- Users, deposits and volume per referral code, over the reporting rows reduced to one per transaction (DuckDB).
SELECT referral_code_user, count(DISTINCT username) AS users, count(*) AS deposits, sum(ta_uco_volume) AS uco_volume
FROM e GROUP BY ALL
