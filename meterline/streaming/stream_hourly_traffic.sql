SELECT region, window_start, application_category, count(*) FILTER (NOT late) AS flows,
    coalesce(sum(bytes) FILTER (NOT late), 0)::BIGINT AS bytes, count(*) FILTER (late) AS late_flows
FROM (
    SELECT *, date_trunc('hour', ts) AS window_start, label_ts > window_start + INTERVAL 2 HOUR AS late
    FROM flows
    WHERE ts IS NOT NULL AND label_ts IS NOT NULL
)
GROUP BY region, window_start, application_category
