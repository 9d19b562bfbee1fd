-- Envelopes, distinct transactions and late envelopes per UTC hour of arrival (DuckDB).
WITH docs AS (
    SELECT CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS payload, ingested_at
    FROM raw_api
), texts AS (
    SELECT
        regexp_replace(CASE WHEN json_type(payload, '$.TA_ID') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
                            ELSE json_extract_string(payload, '$.TA_ID') END,
                       '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS ta_id,
        CASE WHEN json_type(payload, '$.updatedAt') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.updatedAt') END AS updated_text,
        ingested_at
    FROM docs
), typed AS (
    SELECT ta_id, ingested_at,
           CASE WHEN regexp_full_match(updated_text,
                     '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([Tt ][0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?')
                THEN try_cast(CASE WHEN regexp_matches(updated_text, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN updated_text
                                   ELSE updated_text || '+00:00' END AS TIMESTAMPTZ) END AS updated_at
    FROM texts
)
SELECT date_trunc('hour', ingested_at AT TIME ZONE 'UTC') AS hour,
       count(*) AS envelopes,
       count(DISTINCT ta_id) AS transactions,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(updated_at) > 12 * 3600000000) AS late_envelopes
FROM typed
GROUP BY ALL
