WITH daily AS (
    SELECT
        msisdn, rat, application, application_category, client_ip, client_port, location, tag, provinsi,
        kabupaten, kecamatan, quota_name, quota_status, cgi, event_date, event_date_hour <= '2024-02-02--20' AS batch,
        sum(vol_inc) AS vol_inc, sum(quota_usage) AS quota_usage
    FROM matches
    GROUP BY ALL
),
stored AS (
    SELECT unnest(['joined_' || region, 'usage_union']) AS place, msisdn, vol_inc, quota_usage, event_date FROM matches
    UNION ALL
    SELECT 'usage_daily', msisdn, vol_inc, quota_usage, event_date FROM daily
),
repeated_keys AS (
    SELECT *, count(*) AS copies FROM (SELECT * EXCLUDE (batch, vol_inc, quota_usage) FROM daily)
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
    HAVING copies > 1
),
checks AS (
    SELECT
        'not_null_' || target || '_' || unnest(['msisdn', 'vol_inc', 'quota_usage', 'event_date']) AS name, target,
        count(place) - unnest([count(msisdn), count(vol_inc), count(quota_usage), count(event_date)]) AS failures
    FROM targets LEFT JOIN stored ON place = target
    GROUP BY target
    UNION ALL
    SELECT 'unique_usage_daily_key', 'usage_daily', count(*) FROM repeated_keys
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM checks
