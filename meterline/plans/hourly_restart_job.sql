WITH loaded_hours AS (
    SELECT region, unnest(
        generate_series(TIMESTAMP '2024-01-31', (SELECT max(label_ts) FROM raw_flows), INTERVAL 1 HOUR)
    ) AS label_ts
    FROM targets
    WHERE region IS NOT NULL
)
SELECT
    region,
    strftime(label_ts, '%Y-%m-%d--%H') AS event_date_hour,
    count(flow_id) AS row_count,
    coalesce(sum(vol_inc), 0)::BIGINT AS vol_inc,
    coalesce(sum(vol_out), 0)::BIGINT AS vol_out,
    coalesce(sum(quota_usage), 0)::BIGINT AS quota_usage,
    1::BIGINT AS control_rows
FROM loaded_hours LEFT JOIN matches USING (region, label_ts)
GROUP BY region, label_ts
