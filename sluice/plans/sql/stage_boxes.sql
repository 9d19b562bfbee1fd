-- Latest state of every box with its error codes and messages joined (DuckDB).
WITH b_docs AS (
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
)
SELECT box_id, name, model, status, gpsLatitude, gpsLongitude, ucohold, slopshold, createdat AT TIME ZONE 'UTC' AS createdat, updatedat AT TIME ZONE 'UTC' AS updatedat, chambertemp, capacity_uco, capacity_slops, capacity_limit, address, dashcollectionpoint, isopen, group_id, group_name, internal_id, number, lastused AT TIME ZONE 'UTC' AS lastused, leakage, city, region, postcode, box_state, box_error_messages, box_error_code
FROM stg_box_status
