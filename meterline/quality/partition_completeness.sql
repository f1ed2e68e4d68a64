WITH filed AS (
    SELECT region AS source, label_ts FROM raw_flows UNION ALL SELECT 'quota', label_ts FROM raw_records
),
counts AS (
    SELECT label_ts, count(*) FILTER (source = 'north') AS north_rows, count(*) FILTER (source = 'south') AS south_rows,
        count(*) FILTER (source = 'quota') AS quota_rows
    FROM (SELECT unnest(generate_series(min(label_ts), max(label_ts), INTERVAL 1 HOUR)) AS label_ts FROM filed)
    LEFT JOIN filed USING (label_ts)
    GROUP BY label_ts
)
SELECT strftime(label_ts, '%Y-%m-%d--%H') AS event_date_hour, north_rows, south_rows, quota_rows,
    north_rows > 0 AND has_records AS north_ready, south_rows > 0 AND has_records AS south_ready
FROM (
    SELECT *, least(lag(quota_rows, 1, 0) OVER w, quota_rows, lead(quota_rows, 1, 0) OVER w) > 0 AS has_records
    FROM counts
    WINDOW w AS (ORDER BY label_ts)
)
