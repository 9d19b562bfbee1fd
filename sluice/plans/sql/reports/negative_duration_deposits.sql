-- Deposits whose end time precedes their start time, over the reporting rows reduced to one per transaction (DuckDB).
SELECT ta_id, name, username, ta_start_time_wib, ta_end_time_wib, duration_minute FROM e WHERE duration_minute < 0
