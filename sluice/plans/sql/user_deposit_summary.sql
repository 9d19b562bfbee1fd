-- Lifetime deposit totals per depositing user, over the latest version of each
-- transaction (DuckDB).
WITH docs AS (
    SELECT payload, ingested_at FROM raw_api
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), texts AS (
    SELECT
        regexp_replace(CASE WHEN json_type(payload, '$.TA_ID') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
                            ELSE json_extract_string(payload, '$.TA_ID') END, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS ta_id,
        CASE WHEN json_type(payload, '$.updatedAt') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.updatedAt') END AS updated_text,
        CASE WHEN json_type(payload, '$.TA_Start_Time') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.TA_Start_Time') END AS start_text,
        CASE WHEN json_type(payload, '$.TA_USER_ID') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.TA_USER_ID') END AS user_id,
        CASE WHEN json_type(payload, '$.boxId') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.boxId') END AS box_id,
        CASE WHEN json_type(payload, '$.TA_UCO_Volume') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.TA_UCO_Volume') END AS volume_text,
        CASE WHEN json_type(payload, '$.amount') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.amount') END AS amount_text,
        ingested_at
    FROM docs
), staged AS (
    SELECT user_id, box_id,
           try_cast(CASE WHEN regexp_matches(start_text, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN start_text
                         ELSE start_text || '+00:00' END AS TIMESTAMPTZ) AS ta_start_time,
           CASE WHEN regexp_full_match(volume_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(volume_text AS DOUBLE) END AS ta_uco_volume,
           CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(amount_text AS DOUBLE) END AS amount
    FROM texts
    WHERE ta_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ta_id
        ORDER BY try_cast(CASE WHEN regexp_matches(updated_text, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN updated_text
                               ELSE updated_text || '+00:00' END AS TIMESTAMPTZ) DESC NULLS LAST,
                 ingested_at DESC) = 1
)
SELECT user_id,
       count(*) AS deposits,
       sum(ta_uco_volume) AS uco_volume,
       sum(amount) AS amount,
       count(DISTINCT box_id) AS boxes,
       min(ta_start_time) AT TIME ZONE 'UTC' AS first_start,
       max(ta_start_time) AT TIME ZONE 'UTC' AS last_start
FROM staged
GROUP BY user_id
