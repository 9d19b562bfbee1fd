-- Per fetch run: requests, attempts, failures, landed records, and whether it gave up
-- (DuckDB).
WITH pages AS (
    SELECT *, json_valid(body) AS valid FROM api_pages
), requests AS (
    SELECT fetch_id, skip, bool_or(status_code = 200) AS answered FROM pages GROUP BY fetch_id, skip
), tx_good AS (
    SELECT fetch_id, skip,
           CASE WHEN json_type(body, '$.result') = 'ARRAY' THEN json_array_length(body, '$.result') END AS n
    FROM pages
    WHERE feed = 'transactions' AND status_code = 200 AND valid AND json_type(body) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY fetch_id, skip ORDER BY attempt, page_id) = 1
), tx_requests AS (
    SELECT r.fetch_id, r.skip, g.n FROM requests r
    JOIN (SELECT DISTINCT fetch_id FROM pages WHERE feed = 'transactions') f USING (fetch_id)
    LEFT JOIN tx_good g USING (fetch_id, skip)
), tx_stop AS (
    SELECT fetch_id, min(skip) FILTER (WHERE n IS NULL OR n = 0) AS stop_skip FROM tx_requests GROUP BY fetch_id
), tx_records AS (
    SELECT r.fetch_id, sum(r.n) AS records FROM tx_requests r JOIN tx_stop s USING (fetch_id)
    WHERE r.n > 0 AND (s.stop_skip IS NULL OR r.skip < s.stop_skip) GROUP BY r.fetch_id
), other_records AS (
    SELECT fetch_id, sum(CASE
        WHEN feed = 'boxes' AND valid AND json_type(body) = 'ARRAY' THEN json_array_length(body)
        WHEN feed = 'partners' AND valid AND json_type(body) = 'OBJECT' AND json_type(body, '$.result') = 'ARRAY'
            THEN json_array_length(body, '$.result')
        ELSE 0 END) AS records
    FROM pages WHERE feed <> 'transactions' AND status_code = 200 GROUP BY fetch_id
), per_fetch AS (
    SELECT fetch_id, any_value(feed) AS feed, count(*) AS attempts, count(*) FILTER (WHERE status_code <> 200) AS failed_attempts,
           min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
    FROM pages GROUP BY fetch_id
)
SELECT p.fetch_id, p.feed,
       (SELECT count(*) FROM requests r WHERE r.fetch_id = p.fetch_id) AS requests,
       p.attempts, p.failed_attempts,
       (SELECT bool_or(NOT r.answered) FROM requests r WHERE r.fetch_id = p.fetch_id) AS gave_up,
       CAST(coalesce(t.records, o.records, 0) AS BIGINT) AS records,
       p.first_fetched_at AT TIME ZONE 'UTC' AS first_fetched_at,
       p.last_fetched_at AT TIME ZONE 'UTC' AS last_fetched_at
FROM per_fetch p
LEFT JOIN tx_records t USING (fetch_id)
LEFT JOIN other_records o USING (fetch_id)
