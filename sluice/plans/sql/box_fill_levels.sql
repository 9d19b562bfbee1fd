-- Current fill level of every box against its capacity and limit, from the latest state
-- of each box (DuckDB).
WITH docs AS (
    SELECT payload, ingested_at FROM raw_api_box
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), polls AS (
    SELECT
        CASE WHEN json_type(payload, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.id') END AS box_id,
        CASE WHEN json_type(payload, '$.name') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.name') END AS name,
        CASE WHEN json_type(payload, '$.status') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.status') END AS status,
        CASE WHEN json_type(payload, '$.lUCOHold') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.lUCOHold') END AS hold_text,
        CASE WHEN json_type(payload, '$.capacity.uco') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.capacity.uco') END AS capacity_text,
        CASE WHEN json_type(payload, '$.capacity.uco_limit') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.capacity.uco_limit') END AS limit_text,
        CASE WHEN json_type(payload, '$.updatedAt') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.updatedAt') END AS updated_text,
        ingested_at
    FROM docs
), staged AS (
    SELECT box_id, name, status,
           CASE WHEN regexp_full_match(hold_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(hold_text AS DOUBLE) END AS ucohold,
           CASE WHEN regexp_full_match(capacity_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(capacity_text AS DOUBLE) END AS capacity_uco,
           CASE WHEN regexp_full_match(limit_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(limit_text AS DOUBLE) END AS capacity_limit
    FROM polls
    QUALIFY row_number() OVER (
        PARTITION BY box_id
        ORDER BY CASE WHEN regexp_full_match(updated_text,
                          '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([Tt ][0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?')
                      THEN try_cast(CASE WHEN regexp_matches(updated_text, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN updated_text
                                         ELSE updated_text || '+00:00' END AS TIMESTAMPTZ) END DESC NULLS LAST,
                 ingested_at DESC) = 1
)
SELECT box_id, name, status, ucohold, capacity_uco, capacity_limit,
       CASE WHEN capacity_uco <> 0 THEN ucohold / capacity_uco END AS fill_ratio,
       ucohold >= capacity_limit AS at_limit
FROM staged
WHERE box_id IS NOT NULL
