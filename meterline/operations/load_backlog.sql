SELECT
    t.region,
    strftime(due_ts, '%Y-%m-%d--%H') AS due_hour,
    max(event_date_hour) AS last_pending_hour,
    coalesce(date_diff('hour', due_ts, max(label_ts)) + 1, 0) AS pending_hours,
    count(label_ts) AS pending_rows,
    coalesce(sum(bytes), 0)::BIGINT AS pending_bytes
FROM targets AS t
LEFT JOIN raw_flows AS f ON f.region = t.region AND label_ts >= due_ts
WHERE t.region IS NOT NULL
GROUP BY t.region, due_ts
