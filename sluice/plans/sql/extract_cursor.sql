-- Next API window: newest staged update minus 10 minutes (or the default start) to the
-- last scheduled run (DuckDB).
WITH docs AS (
    SELECT payload FROM raw_api
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), texts AS (
    SELECT
        regexp_replace(CASE WHEN json_type(payload, '$.TA_ID') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
                            ELSE json_extract_string(payload, '$.TA_ID') END, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS ta_id,
        CASE WHEN json_type(payload, '$.updatedAt') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.updatedAt') END AS updated_text
    FROM docs
), newest AS (
    SELECT max(try_cast(CASE WHEN regexp_matches(updated_text, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN updated_text
                             ELSE updated_text || '+00:00' END AS TIMESTAMPTZ)) AS m
    FROM texts WHERE ta_id IS NOT NULL
)
SELECT coalesce(strftime((m - INTERVAL 10 MINUTE) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S'), '2026-01-01T00:00:00') AS start_date,
       (SELECT strftime(max(started_at) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') FROM refresh_runs) AS end_date
FROM newest
