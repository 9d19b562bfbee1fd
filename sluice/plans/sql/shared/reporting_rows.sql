-- One reporting row per transaction; follows the staged tables.
, people AS (
    SELECT ta_id, username, referral_code FROM stg_user
), places AS (
    SELECT box_id, name, region FROM stg_box_status
), owners AS (
    SELECT user__id AS user_id, bool_or(coalesce(partner_type_volume_partner, false)) AS is_vp
    FROM stg_vp WHERE user__id IS NOT NULL GROUP BY user__id
), local_times AS (
    SELECT *, ta_start_time AT TIME ZONE 'Asia/Jakarta' AS ta_start_time_wib, ta_end_time AT TIME ZONE 'Asia/Jakarta' AS ta_end_time_wib
    FROM stg_transaction
), e AS (
    SELECT ta_id, name, region, username, if(is_vp, 'Yes', 'No') AS vp_status, ta_start_time_wib, ta_end_time_wib,
           round(date_diff('second', ta_start_time_wib, ta_end_time_wib) / 60, 2) AS duration_minute,
           ta_uco_volume, ta_uco_weight, amount, uco_approved, box_brand_partner,
           if(coalesce(user_brand_partner, 'artotel') IN ('artotel', 'greenbooks'), 'ucollectapps', user_brand_partner) AS user_type_apps,
           coalesce(referral_code, 'no referral code') AS referral_code_user
    FROM local_times LEFT JOIN people USING (ta_id) LEFT JOIN places USING (box_id) LEFT JOIN owners USING (user_id)
)
