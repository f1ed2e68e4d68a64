WITH matched_hours AS (
    SELECT region, label_ts, due_ts, count(*) AS row_count, sum(vol_inc) AS vol_inc, sum(vol_out) AS vol_out
    FROM matches JOIN targets USING (region)
    WHERE label_ts >= due_ts
    GROUP BY region, label_ts, due_ts
),
unbroken AS (
    SELECT * EXCLUDE (due_ts) FROM matched_hours
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY label_ts) = date_diff('hour', due_ts, label_ts) + 1
)
SELECT
    region,
    strftime(due_ts, '%Y-%m-%d--%H') AS first_hour,
    strftime(coalesce(max(label_ts), due_ts - INTERVAL 1 HOUR), '%Y-%m-%d--%H') AS watermark,
    count(label_ts) AS hours_loaded,
    coalesce(sum(row_count), 0)::BIGINT AS row_count,
    coalesce(sum(vol_inc), 0)::BIGINT AS vol_inc,
    coalesce(sum(vol_out), 0)::BIGINT AS vol_out
FROM targets LEFT JOIN unbroken USING (region)
WHERE region IS NOT NULL
GROUP BY region, due_ts
