-- Collected volume of each partner's user against the partner's expected volume (DuckDB).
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
p_docs AS (
    SELECT CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS payload, ingested_at FROM raw_api_vp
), p_texts AS (
    SELECT
        CASE WHEN json_type(payload, '$._id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$._id') END AS t__id,
        CASE WHEN json_type(payload, '$.user_id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.user_id') END AS t_user_id,
        CASE WHEN json_type(payload, '$.partner_account') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.partner_account') END AS t_partner_account,
        CASE WHEN json_type(payload, '$.is_fixed_price') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.is_fixed_price') END AS t_is_fixed_price,
        CASE WHEN json_type(payload, '$.fixed_price') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.fixed_price') END AS t_fixed_price,
        CASE WHEN json_type(payload, '$.bonus_enabled') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.bonus_enabled') END AS t_bonus_enabled,
        CASE WHEN json_type(payload, '$.direct_payment_enabled') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.direct_payment_enabled') END AS t_direct_payment_enabled,
        CASE WHEN json_type(payload, '$.expected_volume') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.expected_volume') END AS t_expected_volume,
        CASE WHEN json_type(payload, '$.total_collected_volume') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.total_collected_volume') END AS t_total_collected_volume,
        CASE WHEN json_type(payload, '$.partner_configuration_id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.partner_configuration_id') END AS t_partner_configuration_id,
        CASE WHEN json_type(payload, '$.country_code') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.country_code') END AS t_country_code,
        CASE WHEN json_type(payload, '$.createdAt') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.createdAt') END AS t_createdat,
        CASE WHEN json_type(payload, '$.updatedAt') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.updatedAt') END AS t_updatedat,
        CASE WHEN json_type(payload, '$.__v') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.__v') END AS t_version_,
        CASE WHEN json_type(payload, '$.partner_type.volume_partner') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.partner_type.volume_partner') END AS t_partner_type_volume_partner,
        CASE WHEN json_type(payload, '$.partner_type.user_partner') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.partner_type.user_partner') END AS t_partner_type_user_partner,
        CASE WHEN json_type(payload, '$.partner_type.location_partner') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.partner_type.location_partner') END AS t_partner_type_location_partner,
        CASE WHEN json_type(payload, '$.partner_id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.partner_id') END AS t_partner_id,
        CASE WHEN json_type(payload, '$.partner_referral_id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.partner_referral_id') END AS t_partner_referral_id,
        CASE WHEN json_type(payload, '$.partner_user_volume_id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.partner_user_volume_id') END AS t_partner_user_volume_id,
        CASE WHEN json_type(payload, '$.partner_location_id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.partner_location_id') END AS t_partner_location_id,
        CASE WHEN json_type(payload, '$.contact.entity_type') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.contact.entity_type') END AS t_contact_entity_type,
        CASE WHEN json_type(payload, '$.contact.sector_type') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.contact.sector_type') END AS t_contact_sector_type,
        CASE WHEN json_type(payload, '$.contact.legal_name') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.contact.legal_name') END AS t_contact_legal_name,
        CASE WHEN json_type(payload, '$.contact.contact_name') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.contact.contact_name') END AS t_contact_contact_name,
        CASE WHEN json_type(payload, '$.contact.contact_address') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.contact.contact_address') END AS t_contact_contact_address,
        CASE WHEN json_type(payload, '$.contact.contact_country') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.contact.contact_country') END AS t_contact_contact_country,
        CASE WHEN json_type(payload, '$.contact.contact_region') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.contact.contact_region') END AS t_contact_contact_region,
        CASE WHEN json_type(payload, '$.contact.contact_city') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.contact.contact_city') END AS t_contact_contact_city,
        CASE WHEN json_type(payload, '$.contact.contact_postalcode') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.contact.contact_postalcode') END AS t_contact_contact_postalcode,
        CASE WHEN json_type(payload, '$.contact.contact_longitude') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.contact.contact_longitude') END AS t_contact_contact_longitude,
        CASE WHEN json_type(payload, '$.contact.contact_latitude') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.contact.contact_latitude') END AS t_contact_contact_latitude,
        CASE WHEN json_type(payload, '$.contact.contact_email') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.contact.contact_email') END AS t_contact_contact_email,
        CASE WHEN json_type(payload, '$.contact.contact_phone') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.contact.contact_phone') END AS t_contact_contact_phone,
        CASE WHEN json_type(payload, '$.contact.contact_ktp') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.contact.contact_ktp') END AS t_contact_contact_ktp,
        CASE WHEN json_type(payload, '$.contact.contact_ktp_encrypted') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.contact.contact_ktp_encrypted') END AS t_contact_contact_ktp_encrypted,
        CASE WHEN json_type(payload, '$.contact.contact_npwp') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.contact.contact_npwp') END AS t_contact_contact_npwp,
        CASE WHEN json_type(payload, '$.contact.contact_npwp_encrypted') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.contact.contact_npwp_encrypted') END AS t_contact_contact_npwp_encrypted,
        CASE WHEN json_type(payload, '$.contact.sustainability_report_email') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.contact.sustainability_report_email') END AS t_contact_sustainability_report_email,
        CASE WHEN json_type(payload, '$.contact.monthly_report_email') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.contact.monthly_report_email') END AS t_contact_monthly_report_email,
        CASE WHEN json_type(payload, '$.payment.bank_name') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.payment.bank_name') END AS t_payment_bank_name,
        CASE WHEN json_type(payload, '$.payment.bank_account_number') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.payment.bank_account_number') END AS t_payment_bank_account_number,
        CASE WHEN json_type(payload, '$.payment.bank_account_number_encrypted') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.payment.bank_account_number_encrypted') END AS t_payment_bank_account_number_encrypted,
        CASE WHEN json_type(payload, '$.payment.bank_account_name') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.payment.bank_account_name') END AS t_payment_bank_account_name,
        CASE WHEN json_type(payload, '$.payment.country') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.payment.country') END AS t_payment_country,
        CASE WHEN json_type(payload, '$.language') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.language') END AS t_language,
        CASE WHEN json_type(payload, '$.events') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.events') END AS t_events,
        CASE WHEN json_type(payload, '$.reports') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.reports') END AS t_reports,
        CASE WHEN json_type(payload, '$.active') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.active') END AS t_active,
        CASE WHEN json_type(payload, '$.disableAt') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.disableAt') END AS t_disableAt,
        CASE WHEN json_type(payload, '$.balance_mistake') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.balance_mistake') END AS t_balance_mistake,
        CASE WHEN json_type(payload, '$.partner_types') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.partner_types') END AS t_partner_types,
        CASE WHEN json_type(payload, '$.user._id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.user._id') END AS t_user__id,
        CASE WHEN json_type(payload, '$.user.name') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.user.name') END AS t_user_name,
        CASE WHEN json_type(payload, '$.user.username') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.user.username') END AS t_user_username,
        CASE WHEN json_type(payload, '$.user.currency') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.user.currency') END AS t_user_currency,
        CASE WHEN json_type(payload, '$.user.referral_code') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.user.referral_code') END AS t_user_referral_code,
        CASE WHEN json_type(payload, '$.collected_volume') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE json_extract_string(payload, '$.collected_volume') END AS t_collected_volume,
        ingested_at
    FROM p_docs
), p_typed AS (
    SELECT
        t__id AS _id,
        t_user_id AS user_id,
        t_partner_account AS partner_account,
        CASE lower(t_is_fixed_price) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_fixed_price,
        CASE WHEN regexp_full_match(t_fixed_price, '[+-]?[0-9]+') THEN CAST(t_fixed_price AS BIGINT) END AS fixed_price,
        CASE lower(t_bonus_enabled) WHEN 'true' THEN true WHEN 'false' THEN false END AS bonus_enabled,
        CASE lower(t_direct_payment_enabled) WHEN 'true' THEN true WHEN 'false' THEN false END AS direct_payment_enabled,
        CASE WHEN regexp_full_match(t_expected_volume, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_expected_volume AS DOUBLE) END AS expected_volume,
        CASE WHEN regexp_full_match(t_total_collected_volume, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_total_collected_volume AS DOUBLE) END AS total_collected_volume,
        t_partner_configuration_id AS partner_configuration_id,
        t_country_code AS country_code,
        CASE WHEN regexp_full_match(t_createdat, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([Tt ][0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(t_createdat, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN t_createdat ELSE t_createdat || '+00:00' END AS TIMESTAMPTZ) END AS createdat,
        CASE WHEN regexp_full_match(t_updatedat, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([Tt ][0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(t_updatedat, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN t_updatedat ELSE t_updatedat || '+00:00' END AS TIMESTAMPTZ) END AS updatedat,
        CASE WHEN regexp_full_match(t_version_, '[+-]?[0-9]+') THEN CAST(t_version_ AS BIGINT) END AS version_,
        CASE lower(t_partner_type_volume_partner) WHEN 'true' THEN true WHEN 'false' THEN false END AS partner_type_volume_partner,
        CASE lower(t_partner_type_user_partner) WHEN 'true' THEN true WHEN 'false' THEN false END AS partner_type_user_partner,
        CASE lower(t_partner_type_location_partner) WHEN 'true' THEN true WHEN 'false' THEN false END AS partner_type_location_partner,
        t_partner_id AS partner_id,
        t_partner_referral_id AS partner_referral_id,
        t_partner_user_volume_id AS partner_user_volume_id,
        t_partner_location_id AS partner_location_id,
        t_contact_entity_type AS contact_entity_type,
        t_contact_sector_type AS contact_sector_type,
        t_contact_legal_name AS contact_legal_name,
        t_contact_contact_name AS contact_contact_name,
        t_contact_contact_address AS contact_contact_address,
        t_contact_contact_country AS contact_contact_country,
        t_contact_contact_region AS contact_contact_region,
        t_contact_contact_city AS contact_contact_city,
        t_contact_contact_postalcode AS contact_contact_postalcode,
        CASE WHEN regexp_full_match(t_contact_contact_longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_contact_contact_longitude AS DOUBLE) END AS contact_contact_longitude,
        CASE WHEN regexp_full_match(t_contact_contact_latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_contact_contact_latitude AS DOUBLE) END AS contact_contact_latitude,
        t_contact_contact_email AS contact_contact_email,
        t_contact_contact_phone AS contact_contact_phone,
        t_contact_contact_ktp AS contact_contact_ktp,
        t_contact_contact_ktp_encrypted AS contact_contact_ktp_encrypted,
        t_contact_contact_npwp AS contact_contact_npwp,
        t_contact_contact_npwp_encrypted AS contact_contact_npwp_encrypted,
        t_contact_sustainability_report_email AS contact_sustainability_report_email,
        t_contact_monthly_report_email AS contact_monthly_report_email,
        t_payment_bank_name AS payment_bank_name,
        t_payment_bank_account_number AS payment_bank_account_number,
        t_payment_bank_account_number_encrypted AS payment_bank_account_number_encrypted,
        t_payment_bank_account_name AS payment_bank_account_name,
        t_payment_country AS payment_country,
        t_language AS language,
        CASE WHEN regexp_full_match(t_events, '[+-]?[0-9]+') THEN CAST(t_events AS BIGINT) END AS events,
        CASE WHEN regexp_full_match(t_reports, '[+-]?[0-9]+') THEN CAST(t_reports AS BIGINT) END AS reports,
        CASE lower(t_active) WHEN 'true' THEN true WHEN 'false' THEN false END AS active,
        CASE WHEN regexp_full_match(t_disableAt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([Tt ][0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN try_cast(CASE WHEN regexp_matches(t_disableAt, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN t_disableAt ELSE t_disableAt || '+00:00' END AS TIMESTAMPTZ) END AS disableAt,
        CASE WHEN regexp_full_match(t_balance_mistake, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_balance_mistake AS DOUBLE) END AS balance_mistake,
        t_partner_types AS partner_types,
        t_user__id AS user__id,
        t_user_name AS user_name,
        t_user_username AS user_username,
        t_user_currency AS user_currency,
        t_user_referral_code AS user_referral_code,
        CASE WHEN regexp_full_match(t_collected_volume, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t_collected_volume AS DOUBLE) END AS collected_volume,
        ingested_at
    FROM p_texts
), stg_vp AS (
    SELECT * FROM p_typed
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedat DESC NULLS LAST, ingested_at DESC) = 1
),
per_user AS (
    SELECT user_id, count(*) AS deposits, sum(ta_uco_volume) AS collected FROM stg_transaction WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT p._id, p.user__id, p.expected_volume, coalesce(u.deposits, 0) AS deposits, coalesce(u.collected, 0) AS collected,
       CASE WHEN p.expected_volume <> 0 THEN coalesce(u.collected, 0) / p.expected_volume END AS ratio
FROM stg_vp p LEFT JOIN per_user u ON p.user__id = u.user_id
WHERE p._id IS NOT NULL
