WITH marked AS (
    SELECT *, coalesce(epoch(ts) - epoch(lag(ts) OVER (PARTITION BY msisdn ORDER BY ts)) > 1800, true) AS opens
    FROM flows
    WHERE msisdn <> '' AND ts IS NOT NULL
)
SELECT msisdn, session_number::INTEGER AS session_number, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS flows,
    sum(bytes)::BIGINT AS bytes, count(DISTINCT application) AS applications, count(DISTINCT location) AS cells
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY msisdn ORDER BY ts) AS session_number FROM marked)
GROUP BY msisdn, session_number
