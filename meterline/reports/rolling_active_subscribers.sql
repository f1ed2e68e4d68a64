WITH activity AS (
    SELECT DISTINCT application_category AS category, msisdn, label_ts
    FROM raw_flows
    WHERE msisdn <> '' AND application_category IS NOT NULL AND label_ts IS NOT NULL
),
grid AS (
    SELECT category AS application_category,
        unnest((SELECT generate_series(min(label_ts), max(label_ts), INTERVAL 1 HOUR) FROM activity)) AS hour_ts
    FROM (SELECT DISTINCT category FROM activity)
)
SELECT application_category, strftime(hour_ts, '%Y-%m-%d--%H') AS event_date_hour,
    count(DISTINCT msisdn) FILTER (label_ts = hour_ts) AS active_1h, count(DISTINCT msisdn) AS active_24h
FROM grid
LEFT JOIN activity ON category = application_category AND label_ts BETWEEN hour_ts - INTERVAL 23 HOUR AND hour_ts
GROUP BY application_category, hour_ts
