-- Share of decided deposits that were approved, per box, over the latest version of each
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
        CASE WHEN json_type(payload, '$.boxId') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.boxId') END AS box_id,
        CASE WHEN json_type(payload, '$.UCO_Approved') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.UCO_Approved') END AS approved_text,
        ingested_at
    FROM docs
), staged AS (
    SELECT box_id,
           CASE lower(approved_text) WHEN 'true' THEN true WHEN 'false' THEN false END AS uco_approved
    FROM texts
    WHERE ta_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ta_id
        ORDER BY try_cast(CASE WHEN regexp_matches(updated_text, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN updated_text
                               ELSE updated_text || '+00:00' END AS TIMESTAMPTZ) DESC NULLS LAST,
                 ingested_at DESC) = 1
)
SELECT box_id,
       count(uco_approved) AS decided,
       count(*) FILTER (WHERE uco_approved) AS approved,
       CASE WHEN count(uco_approved) > 0 THEN (count(*) FILTER (WHERE uco_approved)) / count(uco_approved) END AS rate
FROM staged
WHERE box_id IS NOT NULL
GROUP BY box_id
