-- Transaction versions that arrived more than 12 hours after their update (DuckDB).
WITH docs AS (
    SELECT payload, ingested_at FROM raw_api
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), texts AS (
    SELECT
        regexp_replace(CASE WHEN json_type(payload, '$.TA_ID') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
                            ELSE json_extract_string(payload, '$.TA_ID') END, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS ta_id,
        CASE WHEN json_type(payload, '$.updatedAt') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.updatedAt') END AS updated_text,
        ingested_at
    FROM docs
), typed AS (
    SELECT ta_id,
           try_cast(CASE WHEN regexp_matches(updated_text, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN updated_text
                         ELSE updated_text || '+00:00' END AS TIMESTAMPTZ) AS updated_at,
           ingested_at
    FROM texts
)
SELECT ta_id,
       updated_at AT TIME ZONE 'UTC' AS updated_at,
       ingested_at AT TIME ZONE 'UTC' AS ingested_at,
       (epoch_us(ingested_at) - epoch_us(updated_at)) / 3600000000.0 AS lag_hours
FROM typed
WHERE ta_id IS NOT NULL AND epoch_us(ingested_at) - epoch_us(updated_at) > 12 * 3600000000
