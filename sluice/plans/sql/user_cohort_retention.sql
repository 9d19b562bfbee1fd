-- Weekly cohorts (ISO weeks from Monday, UTC) and their activity in later weeks (DuckDB).
WITH tx_docs AS (
    SELECT payload, ingested_at FROM raw_api WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), tx_texts AS (
    SELECT
        CASE WHEN json_type(payload, '$._id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$._id') END AS t__id,
        CASE WHEN json_type(payload, '$.boxId') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.boxId') END AS t_box_id,
        CASE WHEN json_type(payload, '$.TA_USER_ID') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.TA_USER_ID') END AS t_user_id,
        CASE WHEN json_type(payload, '$.TA_ID') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.TA_ID') END AS t_ta_id,
        CASE WHEN json_type(payload, '$.TA_Start_Time') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.TA_Start_Time') END AS t_ta_start_time,
        CASE WHEN json_type(payload, '$.TA_End_Time') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.TA_End_Time') END AS t_ta_end_time,
        CASE WHEN json_type(payload, '$.createdAt') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.createdAt') END AS t_created_at,
        CASE WHEN json_type(payload, '$.updatedAt') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.updatedAt') END AS t_updated_at,
        CASE WHEN json_type(payload, '$.TA_UCO_Volume') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.TA_UCO_Volume') END AS t_ta_uco_volume,
        CASE WHEN json_type(payload, '$.TA_Slops_Volume') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.TA_Slops_Volume') END AS t_ta_slops_volume,
        CASE WHEN json_type(payload, '$.TA_UCO_Weight') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.TA_UCO_Weight') END AS t_ta_uco_weight,
        CASE WHEN json_type(payload, '$.TA_Slops_Weight') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.TA_Slops_Weight') END AS t_ta_slops_weight,
        CASE WHEN json_type(payload, '$.UCO_Approved') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.UCO_Approved') END AS t_uco_approved,
        CASE WHEN json_type(payload, '$.amount') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.amount') END AS t_amount,
        CASE WHEN json_type(payload, '$.address.address') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.address.address') END AS t_address_detail,
        CASE WHEN json_type(payload, '$.address.city') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.address.city') END AS t_city,
        CASE WHEN json_type(payload, '$.address.country') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.address.country') END AS t_country,
        CASE WHEN json_type(payload, '$.address.postcode') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.address.postcode') END AS t_postcode,
        CASE WHEN json_type(payload, '$.bonus') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.bonus') END AS t_bonus,
        CASE WHEN json_type(payload, '$.totalAmount') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.totalAmount') END AS t_total_amount,
        CASE WHEN json_type(payload, '$.method') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.method') END AS t_method,
        CASE WHEN json_type(payload, '$.extraData.alcohol_level') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.extraData.alcohol_level') END AS t_alcohol_level,
        CASE WHEN json_type(payload, '$.extraData.carbon_level') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.extraData.carbon_level') END AS t_carbon_level,
        CASE WHEN json_type(payload, '$.extraData.density') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.extraData.density') END AS t_density,
        CASE WHEN json_type(payload, '$.extraData.density_blackbox') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.extraData.density_blackbox') END AS t_density_blackbox,
        CASE WHEN json_type(payload, '$.extraData.density_config') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.extraData.density_config') END AS t_density_config,
        CASE WHEN json_type(payload, '$.extraData.detail_transaction') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.extraData.detail_transaction') END AS t_detail_transaction,
        CASE WHEN json_type(payload, '$.fare') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.fare') END AS t_fare,
        CASE WHEN json_type(payload, '$.admin_id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.admin_id') END AS t_admin_id,
        CASE WHEN json_type(payload, '$.uco_price_per_liter') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.uco_price_per_liter') END AS t_uco_price_per_liter,
        CASE WHEN json_type(payload, '$.slug.user_brand_partner') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.slug.user_brand_partner') END AS t_user_brand_partner,
        CASE WHEN json_type(payload, '$.slug.box_brand_partner') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.slug.box_brand_partner') END AS t_box_brand_partner,
        ingested_at
    FROM tx_docs
), tx_typed AS (
    SELECT
        t__id AS _id,
        t_box_id AS box_id,
        t_user_id AS user_id,
        regexp_replace(t_ta_id, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS ta_id,
        CASE WHEN regexp_full_match(t_ta_start_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([Tt ][0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(t_ta_start_time, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN t_ta_start_time ELSE t_ta_start_time || '+00:00' END AS TIMESTAMPTZ) END AS ta_start_time,
        CASE WHEN regexp_full_match(t_ta_end_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([Tt ][0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(t_ta_end_time, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN t_ta_end_time ELSE t_ta_end_time || '+00:00' END AS TIMESTAMPTZ) END AS ta_end_time,
        CASE WHEN regexp_full_match(t_created_at, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([Tt ][0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(t_created_at, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN t_created_at ELSE t_created_at || '+00:00' END AS TIMESTAMPTZ) END AS created_at,
        CASE WHEN regexp_full_match(t_updated_at, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([Tt ][0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(t_updated_at, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN t_updated_at ELSE t_updated_at || '+00:00' END AS TIMESTAMPTZ) END AS updated_at,
        CASE WHEN regexp_full_match(t_ta_uco_volume, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_ta_uco_volume AS DOUBLE) END AS ta_uco_volume,
        CASE WHEN regexp_full_match(t_ta_slops_volume, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_ta_slops_volume AS DOUBLE) END AS ta_slops_volume,
        CASE WHEN regexp_full_match(t_ta_uco_weight, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_ta_uco_weight AS DOUBLE) END AS ta_uco_weight,
        CASE WHEN regexp_full_match(t_ta_slops_weight, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_ta_slops_weight AS DOUBLE) END AS ta_slops_weight,
        CASE lower(t_uco_approved) WHEN 'true' THEN true WHEN 'false' THEN false END AS uco_approved,
        CASE WHEN regexp_full_match(t_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_amount AS DOUBLE) END AS amount,
        t_address_detail AS address_detail,
        t_city AS city,
        t_country AS country,
        t_postcode AS postcode,
        CASE WHEN regexp_full_match(t_bonus, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_bonus AS DOUBLE) END AS bonus,
        CASE WHEN regexp_full_match(t_total_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_total_amount AS DOUBLE) END AS total_amount,
        t_method AS method,
        t_alcohol_level AS alcohol_level,
        t_carbon_level AS carbon_level,
        CASE WHEN regexp_full_match(t_density, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_density AS DOUBLE) END AS density,
        CASE WHEN regexp_full_match(t_density_blackbox, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_density_blackbox AS DOUBLE) END AS density_blackbox,
        CASE WHEN regexp_full_match(t_density_config, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_density_config AS DOUBLE) END AS density_config,
        t_detail_transaction AS detail_transaction,
        CASE WHEN regexp_full_match(t_fare, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_fare AS DOUBLE) END AS fare,
        t_admin_id AS admin_id,
        CASE WHEN regexp_full_match(t_uco_price_per_liter, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_uco_price_per_liter AS DOUBLE) END AS uco_price_per_liter,
        t_user_brand_partner AS user_brand_partner,
        t_box_brand_partner AS box_brand_partner,
        ingested_at
    FROM tx_texts
), stg_transaction AS (
    SELECT * FROM tx_typed WHERE ta_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ta_id ORDER BY updated_at DESC NULLS LAST, ingested_at DESC) = 1
),
weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', ta_start_time AT TIME ZONE 'UTC') AS DATE) AS week
    FROM stg_transaction WHERE user_id IS NOT NULL AND ta_start_time IS NOT NULL
), cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, w.week) / 7 AS INTEGER) AS week_offset, s.cohort_size, count(*) AS active
FROM weeks w JOIN cohorts c USING (user_id) JOIN sizes s USING (cohort_week)
GROUP BY ALL
