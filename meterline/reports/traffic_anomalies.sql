WITH counted AS (
    SELECT * FROM flows WHERE label_ts IS NOT NULL AND application_category IS NOT NULL
),
grid AS (
    SELECT region, application_category, unnest(range(midnight, midnight + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS label_ts
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT date_trunc('day', label_ts)::TIMESTAMP) FROM counted)) AS midnight
        FROM (SELECT DISTINCT region, application_category FROM counted)
    )
),
compared AS (
    SELECT region, application_category, strftime(label_ts, '%Y-%m-%d--%H') AS event_date_hour, count(flow_id) AS flows,
        median(count(flow_id)) OVER (PARTITION BY region, application_category, hour(label_ts)) AS baseline
    FROM grid LEFT JOIN counted USING (region, application_category, label_ts)
    GROUP BY region, application_category, label_ts
)
SELECT *, CASE WHEN flows > baseline THEN 'surge' ELSE 'drop' END AS direction
FROM compared
WHERE abs(flows - baseline) > 5 AND abs(flows - baseline) > baseline / 2
