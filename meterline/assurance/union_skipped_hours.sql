WITH skipped AS (
    SELECT region, unnest(
        generate_series(due_ts, (SELECT watermark_ts FROM targets WHERE target = 'usage_union'), INTERVAL 1 HOUR)
    ) AS label_ts
    FROM targets
    WHERE region IS NOT NULL
)
SELECT region, strftime(label_ts, '%Y-%m-%d--%H') AS event_date_hour, count(flow_id) AS lost_rows,
    count(DISTINCT msisdn) AS subscribers, coalesce(sum(bytes), 0)::BIGINT AS lost_bytes
FROM skipped LEFT JOIN matches USING (region, label_ts)
GROUP BY region, label_ts
