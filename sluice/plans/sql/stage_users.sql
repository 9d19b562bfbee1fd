-- The user embedded in each transaction, one row per transaction key (DuckDB).
WITH u_docs AS (
    SELECT payload, ingested_at, json_extract(payload, '$.user[*]') AS elems
    FROM raw_api WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.user') = 'ARRAY'
), u_elems AS (
    SELECT payload, ingested_at, unnest(elems) AS elem, generate_subscripts(elems, 1) AS user_pos FROM u_docs
), u_texts AS (
    SELECT
        CASE WHEN json_type(payload, '$._id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$._id') END AS t__id,
        CASE WHEN json_type(payload, '$.TA_ID') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.TA_ID') END AS t_ta_id,
        CASE WHEN json_type(payload, '$.createdAt') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.createdAt') END AS t_created_at,
        CASE WHEN json_type(payload, '$.updatedAt') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.updatedAt') END AS t_updated_at,
        CASE WHEN json_type(elem, '$.name') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(elem, '$.name') END AS full_name,
        CASE WHEN json_type(elem, '$.username') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(elem, '$.username') END AS username,
        CASE WHEN json_type(elem, '$.user_type') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(elem, '$.user_type') END AS user_type,
        CASE WHEN json_type(elem, '$.email') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(elem, '$.email') END AS email,
        CASE WHEN json_type(elem, '$.phone.number') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(elem, '$.phone.number') END AS phone_number,
        CASE WHEN json_type(elem, '$.address') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(elem, '$.address') END AS address,
        CASE WHEN json_type(elem, '$.city') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(elem, '$.city') END AS city,
        CASE WHEN json_type(elem, '$.postcode') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(elem, '$.postcode') END AS postcode,
        CASE WHEN json_type(elem, '$.region') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(elem, '$.region') END AS region,
        CASE WHEN json_type(elem, '$.country') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(elem, '$.country') END AS country,
        CASE WHEN json_type(elem, '$.currency') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(elem, '$.currency') END AS currency,
        CASE WHEN json_type(elem, '$.referral_code') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(elem, '$.referral_code') END AS referral_code,
        ingested_at, user_pos
    FROM u_elems
), u_typed AS (
    SELECT
        t__id AS _id,
        regexp_replace(t_ta_id, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS ta_id,
        CASE WHEN regexp_full_match(t_created_at, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([Tt ][0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(t_created_at, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN t_created_at ELSE t_created_at || '+00:00' END AS TIMESTAMPTZ) END AS created_at,
        CASE WHEN regexp_full_match(t_updated_at, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([Tt ][0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(t_updated_at, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN t_updated_at ELSE t_updated_at || '+00:00' END AS TIMESTAMPTZ) END AS updated_at,
        full_name, username, user_type, email, phone_number, address, city, postcode, region, country, currency, referral_code, ingested_at, user_pos
    FROM u_texts
), stg_user AS (
    SELECT * FROM u_typed WHERE ta_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ta_id ORDER BY updated_at DESC NULLS LAST, ingested_at DESC, user_pos) = 1
)
SELECT _id, ta_id, full_name, username, user_type, email, phone_number, address, city, postcode, region, country, currency, referral_code, created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at, ingested_at AT TIME ZONE 'UTC' AS ingested_at
FROM stg_user
