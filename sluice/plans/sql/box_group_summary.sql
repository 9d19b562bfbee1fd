-- Per box group: boxes, boxes online, boxes reporting errors and oil held, over the latest
-- state of each box (DuckDB).
WITH docs AS (
    SELECT CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS payload, ingested_at
    FROM raw_api_box
), polls AS (
    SELECT
        CASE WHEN json_type(payload, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.id') END AS box_id,
        CASE WHEN json_type(payload, '$.status') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.status') END AS status,
        CASE WHEN json_type(payload, '$.group_name') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.group_name') END AS group_name,
        CASE WHEN json_type(payload, '$.lUCOHold') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.lUCOHold') END AS hold_text,
        CASE WHEN json_type(payload, '$.updatedAt') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.updatedAt') END AS updated_text,
        CASE WHEN json_type(payload, '$.box_error_message') = 'ARRAY' THEN
            array_to_string(list_filter(list_transform(json_extract(payload, '$.box_error_message[*]'),
                lambda x: CASE WHEN json_type(x, '$.code') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
                          ELSE json_extract_string(x, '$.code') END), lambda x: x IS NOT NULL), ' | ')
        ELSE '' END AS box_error_code,
        ingested_at
    FROM docs
), staged AS (
    SELECT box_id, status, group_name, box_error_code,
           CASE WHEN regexp_full_match(hold_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(hold_text AS DOUBLE) END AS ucohold
    FROM polls
    QUALIFY row_number() OVER (
        PARTITION BY box_id
        ORDER BY CASE WHEN regexp_full_match(updated_text,
                          '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([Tt ][0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?')
                      THEN try_cast(CASE WHEN regexp_matches(updated_text, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN updated_text
                                         ELSE updated_text || '+00:00' END AS TIMESTAMPTZ) END DESC NULLS LAST,
                 ingested_at DESC) = 1
)
SELECT group_name,
       count(*) AS boxes,
       count(*) FILTER (WHERE status = 'online') AS online,
       count(*) FILTER (WHERE box_error_code <> '') AS with_errors,
       sum(ucohold) AS uco_held
FROM staged
GROUP BY group_name
