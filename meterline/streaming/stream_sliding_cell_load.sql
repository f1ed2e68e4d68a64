SELECT location, window_start, count(*) AS flows, sum(bytes)::BIGINT AS bytes, max(bytes) AS max_bytes
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM flows
    WHERE location <> '' AND ts IS NOT NULL
)
GROUP BY location, window_start
