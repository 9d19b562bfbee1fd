-- Boxes with no deposit started in the final seven days before the last scheduled run (DuckDB).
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
b_docs AS (
    SELECT CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS payload, ingested_at FROM raw_api_box
), b_texts AS (
    SELECT
        CASE WHEN json_type(payload, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.id') END AS t_box_id,
        CASE WHEN json_type(payload, '$.name') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.name') END AS t_name,
        CASE WHEN json_type(payload, '$.model') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.model') END AS t_model,
        CASE WHEN json_type(payload, '$.status') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.status') END AS t_status,
        CASE WHEN json_type(payload, '$.gpsLatitude') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.gpsLatitude') END AS t_gpsLatitude,
        CASE WHEN json_type(payload, '$.gpsLongitude') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.gpsLongitude') END AS t_gpsLongitude,
        CASE WHEN json_type(payload, '$.lUCOHold') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.lUCOHold') END AS t_ucohold,
        CASE WHEN json_type(payload, '$.lSlopsHold') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.lSlopsHold') END AS t_slopshold,
        CASE WHEN json_type(payload, '$.createdAt') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.createdAt') END AS t_createdat,
        CASE WHEN json_type(payload, '$.updatedAt') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.updatedAt') END AS t_updatedat,
        CASE WHEN json_type(payload, '$.chamberTemp') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.chamberTemp') END AS t_chambertemp,
        CASE WHEN json_type(payload, '$.capacity.uco') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.capacity.uco') END AS t_capacity_uco,
        CASE WHEN json_type(payload, '$.capacity.slops') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.capacity.slops') END AS t_capacity_slops,
        CASE WHEN json_type(payload, '$.capacity.uco_limit') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.capacity.uco_limit') END AS t_capacity_limit,
        CASE WHEN json_type(payload, '$.address') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.address') END AS t_address,
        CASE WHEN json_type(payload, '$.dashCollectionPoint') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.dashCollectionPoint') END AS t_dashcollectionpoint,
        CASE WHEN json_type(payload, '$.isOpen') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.isOpen') END AS t_isopen,
        CASE WHEN json_type(payload, '$.group') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.group') END AS t_group_id,
        CASE WHEN json_type(payload, '$.group_name') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.group_name') END AS t_group_name,
        CASE WHEN json_type(payload, '$.internal_id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.internal_id') END AS t_internal_id,
        CASE WHEN json_type(payload, '$.number') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.number') END AS t_number,
        CASE WHEN json_type(payload, '$.lastUsed') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.lastUsed') END AS t_lastused,
        CASE WHEN json_type(payload, '$.leakage') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.leakage') END AS t_leakage,
        CASE WHEN json_type(payload, '$.city') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.city') END AS t_city,
        CASE WHEN json_type(payload, '$.region') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.region') END AS t_region,
        CASE WHEN json_type(payload, '$.postcode') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.postcode') END AS t_postcode,
        CASE WHEN json_type(payload, '$.box_state') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.box_state') END AS t_box_state,
        CASE WHEN json_type(payload, '$.box_error_message') = 'ARRAY' THEN array_to_string(list_filter(list_transform(json_extract(payload, '$.box_error_message[*]'), lambda x: CASE WHEN json_type(x, '$.message') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(x, '$.message') END), lambda x: x IS NOT NULL), ' | ') ELSE '' END AS box_error_messages,
        CASE WHEN json_type(payload, '$.box_error_message') = 'ARRAY' THEN array_to_string(list_filter(list_transform(json_extract(payload, '$.box_error_message[*]'), lambda x: CASE WHEN json_type(x, '$.code') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(x, '$.code') END), lambda x: x IS NOT NULL), ' | ') ELSE '' END AS box_error_code,
        ingested_at
    FROM b_docs
), b_typed AS (
    SELECT
        t_box_id AS box_id,
        t_name AS name,
        t_model AS model,
        t_status AS status,
        CASE WHEN regexp_full_match(t_gpsLatitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_gpsLatitude AS DOUBLE) END AS gpsLatitude,
        CASE WHEN regexp_full_match(t_gpsLongitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_gpsLongitude AS DOUBLE) END AS gpsLongitude,
        CASE WHEN regexp_full_match(t_ucohold, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_ucohold AS DOUBLE) END AS ucohold,
        CASE WHEN regexp_full_match(t_slopshold, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_slopshold AS DOUBLE) END AS slopshold,
        CASE WHEN regexp_full_match(t_createdat, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([Tt ][0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(t_createdat, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN t_createdat ELSE t_createdat || '+00:00' END AS TIMESTAMPTZ) END AS createdat,
        CASE WHEN regexp_full_match(t_updatedat, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([Tt ][0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(t_updatedat, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN t_updatedat ELSE t_updatedat || '+00:00' END AS TIMESTAMPTZ) END AS updatedat,
        CASE WHEN regexp_full_match(t_chambertemp, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_chambertemp AS DOUBLE) END AS chambertemp,
        CASE WHEN regexp_full_match(t_capacity_uco, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_capacity_uco AS DOUBLE) END AS capacity_uco,
        CASE WHEN regexp_full_match(t_capacity_slops, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_capacity_slops AS DOUBLE) END AS capacity_slops,
        CASE WHEN regexp_full_match(t_capacity_limit, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_capacity_limit AS DOUBLE) END AS capacity_limit,
        t_address AS address,
        CASE lower(t_dashcollectionpoint) WHEN 'true' THEN true WHEN 'false' THEN false END AS dashcollectionpoint,
        CASE lower(t_isopen) WHEN 'true' THEN true WHEN 'false' THEN false END AS isopen,
        t_group_id AS group_id,
        t_group_name AS group_name,
        t_internal_id AS internal_id,
        CASE WHEN regexp_full_match(t_number, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_number AS DOUBLE) END AS number,
        CASE WHEN regexp_full_match(t_lastused, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([Tt ][0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(t_lastused, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN t_lastused ELSE t_lastused || '+00:00' END AS TIMESTAMPTZ) END AS lastused,
        CASE lower(t_leakage) WHEN 'true' THEN true WHEN 'false' THEN false END AS leakage,
        t_city AS city,
        t_region AS region,
        t_postcode AS postcode,
        t_box_state AS box_state,
        box_error_messages, box_error_code, ingested_at
    FROM b_texts
), stg_box_status AS (
    SELECT * FROM b_typed
    QUALIFY row_number() OVER (PARTITION BY box_id ORDER BY updatedat DESC NULLS LAST, ingested_at DESC) = 1
),
as_of AS (SELECT max(started_at) AS t FROM refresh_runs),
per_box AS (
    SELECT box_id, max(ta_start_time) AS last_start,
           bool_or(ta_start_time >= (SELECT t FROM as_of) - INTERVAL 7 DAY) AS recent
    FROM stg_transaction WHERE box_id IS NOT NULL GROUP BY box_id
)
SELECT b.box_id, b.name, b.status, p.last_start AT TIME ZONE 'UTC' AS last_start
FROM stg_box_status b LEFT JOIN per_box p ON b.box_id = p.box_id
WHERE b.box_id IS NOT NULL AND NOT coalesce(p.recent, false)
