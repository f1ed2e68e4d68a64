WITH running AS (
    SELECT msisdn, reserved_2, left(time_text, 10) AS day, ts,
        sum(coalesce(quota_usage, 0)) OVER (PARTITION BY msisdn, reserved_2, left(time_text, 10) ORDER BY ts) AS total
    FROM records
    WHERE msisdn <> '' AND ts IS NOT NULL
)
SELECT msisdn, reserved_2, day, threshold, min(ts) AS reached_ts, arg_min(total, ts)::BIGINT AS total_bytes
FROM (SELECT *, unnest([10000000, 50000000])::BIGINT AS threshold FROM running)
WHERE total >= threshold
GROUP BY msisdn, reserved_2, day, threshold
