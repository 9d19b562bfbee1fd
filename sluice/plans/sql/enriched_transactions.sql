-- The reporting table: staged transactions with user, box and partner attributes, local
-- times and labels (DuckDB).
-- Follows the staged tables.
, people AS (
    SELECT ta_id, username, full_name, user_type, email, phone_number, city AS user_city, postcode AS user_postcode,
           region AS user_region, referral_code
    FROM stg_user
), places AS (
    SELECT box_id, name, city AS box_city, region, group_name, postcode AS box_postcode, model AS box_model FROM stg_box_status
), owners AS (
    SELECT user__id AS user_id, partner_type_volume_partner AS is_vp, partner_account, contact_legal_name FROM stg_vp
), local_times AS (
    SELECT * REPLACE (updated_at AT TIME ZONE 'Asia/Jakarta' AS updated_at),
           ta_start_time AT TIME ZONE 'Asia/Jakarta' AS ta_start_time_wib, ta_end_time AT TIME ZONE 'Asia/Jakarta' AS ta_end_time_wib
    FROM stg_transaction
)
SELECT ta_id, name, box_city, region, username, group_name, if(is_vp, 'Yes', 'No') AS vp_status,
       ta_start_time_wib, ta_end_time_wib, updated_at,
       round(date_diff('second', ta_start_time_wib, ta_end_time_wib) / 60, 2) AS duration_minute,
       ta_uco_volume, ta_slops_volume, ta_uco_weight, ta_slops_weight, uco_approved, amount, bonus, fare, total_amount, method,
       density, detail_transaction, box_brand_partner, alcohol_level, box_postcode, full_name, user_type, email, phone_number,
       user_city, user_postcode, user_region, referral_code, partner_account, contact_legal_name, box_model,
       if(coalesce(user_brand_partner, 'artotel') IN ('artotel', 'greenbooks'), 'ucollectapps', user_brand_partner) AS user_type_apps,
       coalesce(referral_code, 'no referral code') AS referral_code_user
FROM local_times LEFT JOIN people USING (ta_id) LEFT JOIN places USING (box_id) LEFT JOIN owners USING (user_id)
