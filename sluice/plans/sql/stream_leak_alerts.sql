-- One alert per box state (box id, update time) whose polls report a leak (DuckDB).
WITH polls AS (
    SELECT
        CASE WHEN json_type(payload, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.id') END AS box_id,
        CASE WHEN json_type(payload, '$.status') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.status') END AS status,
        CASE WHEN json_type(payload, '$.leakage') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.leakage') END AS leak_text,
        CASE WHEN json_type(payload, '$.updatedAt') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.updatedAt') END AS updated_text,
        ingested_at
    FROM raw_api_box
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), typed AS (
    SELECT box_id, status, ingested_at,
           CASE WHEN regexp_full_match(updated_text,
                     '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([Tt ][0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?')
                THEN try_cast(CASE WHEN regexp_matches(updated_text, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN updated_text
                                   ELSE updated_text || '+00:00' END AS TIMESTAMPTZ) END AS updatedat
    FROM polls
    WHERE lower(leak_text) = 'true'
)
SELECT box_id, updatedat AT TIME ZONE 'UTC' AS updatedat, count(*) AS polls,
       min(ingested_at) AT TIME ZONE 'UTC' AS first_seen, max(ingested_at) AT TIME ZONE 'UTC' AS last_seen,
       arg_max(status, ingested_at) AS status
FROM typed
GROUP BY ALL
