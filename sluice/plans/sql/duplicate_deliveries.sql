-- Repeated deliveries per feed and UTC ingestion day (DuckDB).
WITH raw AS (
    SELECT 'transactions' AS feed, payload, ingested_at FROM raw_api
    UNION ALL SELECT 'boxes', payload, ingested_at FROM raw_api_box
    UNION ALL SELECT 'partners', payload, ingested_at FROM raw_api_vp
)
SELECT feed,
       CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date,
       count(*) AS rows,
       count(*) - count(DISTINCT (payload, ingested_at)) AS exact_repeats,
       count(*) - count(DISTINCT payload) AS payload_repeats
FROM raw
GROUP BY ALL
