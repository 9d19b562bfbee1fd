-- Users owning more than one partner profile, from the latest version of each profile
-- (DuckDB).
WITH docs AS (
    SELECT payload, ingested_at FROM raw_api_vp
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), texts AS (
    SELECT
        CASE WHEN json_type(payload, '$._id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$._id') END AS partner_id,
        CASE WHEN json_type(payload, '$.user._id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.user._id') END AS user__id,
        CASE WHEN json_type(payload, '$.updatedAt') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.updatedAt') END AS updated_text,
        ingested_at
    FROM docs
), staged AS (
    SELECT partner_id, user__id
    FROM texts
    QUALIFY row_number() OVER (
        PARTITION BY partner_id
        ORDER BY try_cast(CASE WHEN regexp_matches(updated_text, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN updated_text
                               ELSE updated_text || '+00:00' END AS TIMESTAMPTZ) DESC NULLS LAST,
                 ingested_at DESC) = 1
)
SELECT user__id, count(*) AS partners, list_sort(list(partner_id)) AS partner_ids
FROM staged
WHERE user__id IS NOT NULL AND partner_id IS NOT NULL
GROUP BY user__id
HAVING count(*) > 1
