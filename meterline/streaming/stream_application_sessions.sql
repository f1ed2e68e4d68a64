WITH marked AS (
    SELECT *,
        coalesce(epoch(ts) - epoch(lag(ts) OVER (PARTITION BY msisdn, application ORDER BY ts)) > 600, true) AS opens
    FROM flows
    WHERE msisdn <> '' AND application IS NOT NULL AND ts IS NOT NULL
)
SELECT msisdn, application, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS flows, sum(bytes)::BIGINT AS bytes
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY msisdn, application ORDER BY ts) AS number FROM marked)
GROUP BY msisdn, application, number
