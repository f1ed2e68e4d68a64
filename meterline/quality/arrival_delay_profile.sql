WITH delays AS (
    SELECT source, date_diff('hour', date_trunc('hour', ts), label_ts) AS delay_hours, count(*) AS row_count
    FROM (
        SELECT 'flowlog_' || region AS source, ts, label_ts FROM raw_flows
        UNION ALL
        SELECT 'quota_records', ts, label_ts FROM raw_records
    )
    GROUP BY ALL
)
SELECT *,
    sum(row_count) OVER (PARTITION BY source ORDER BY delay_hours) / sum(row_count) OVER (PARTITION BY source)
        AS cumulative_share
FROM delays
WHERE delay_hours IS NOT NULL
UNION ALL
SELECT *, NULL FROM delays WHERE delay_hours IS NULL
