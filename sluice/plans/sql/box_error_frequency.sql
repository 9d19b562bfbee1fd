-- How often each error code occurs across distinct box states (box id, update time) in the
-- poll history (DuckDB).
WITH docs AS (
    SELECT payload, ingested_at FROM raw_api_box
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), polls AS (
    SELECT
        CASE WHEN json_type(payload, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.id') END AS box_id,
        CASE WHEN json_type(payload, '$.updatedAt') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.updatedAt') END AS updated_text,
        CASE WHEN json_type(payload, '$.box_error_message') = 'ARRAY' THEN
            list_transform(json_extract(payload, '$.box_error_message[*]'),
                lambda x: CASE WHEN json_type(x, '$.code') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
                          ELSE json_extract_string(x, '$.code') END)
        ELSE [] END AS codes,
        ingested_at
    FROM docs
), occurrences AS (
    SELECT box_id,
           CASE WHEN regexp_full_match(updated_text,
                     '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([Tt ][0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?')
                THEN try_cast(CASE WHEN regexp_matches(updated_text, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN updated_text
                                   ELSE updated_text || '+00:00' END AS TIMESTAMPTZ) END AS updatedat,
           unnest(codes) AS code,
           ingested_at
    FROM polls
)
SELECT code,
       count(DISTINCT (coalesce(box_id, chr(0)), coalesce(CAST(updatedat AS VARCHAR), chr(0)))) AS states,
       count(DISTINCT box_id) AS boxes,
       min(ingested_at) AT TIME ZONE 'UTC' AS first_seen,
       max(ingested_at) AT TIME ZONE 'UTC' AS last_seen
FROM occurrences
WHERE code IS NOT NULL
GROUP BY code
