-- Stretches longer than 13 hours between consecutive distinct poll times of a box (DuckDB).
WITH docs AS (
    SELECT payload, ingested_at FROM raw_api_box
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), polls AS (
    SELECT DISTINCT
        CASE WHEN json_type(payload, '$.id') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
             ELSE json_extract_string(payload, '$.id') END AS box_id,
        ingested_at
    FROM docs
), ordered AS (
    SELECT box_id, lag(ingested_at) OVER (PARTITION BY box_id ORDER BY ingested_at) AS gap_start, ingested_at AS gap_end
    FROM polls WHERE box_id IS NOT NULL
)
SELECT box_id,
       gap_start AT TIME ZONE 'UTC' AS gap_start,
       gap_end AT TIME ZONE 'UTC' AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM ordered
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 13 * 3600000000
