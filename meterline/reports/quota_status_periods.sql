WITH observed AS (
    SELECT msisdn, reserved_2, ts, max(quota_status) AS quota_status
    FROM records
    WHERE msisdn <> '' AND quota_status IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY msisdn, reserved_2 ORDER BY ts)
            - row_number() OVER (PARTITION BY msisdn, reserved_2, quota_status ORDER BY ts) AS period
    FROM observed
)
SELECT msisdn, reserved_2, min(ts) AS valid_from,
    lead(min(ts)) OVER (PARTITION BY msisdn, reserved_2 ORDER BY min(ts)) AS valid_to, quota_status,
    count(*) AS observations
FROM numbered
GROUP BY msisdn, reserved_2, quota_status, period
