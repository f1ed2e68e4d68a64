WITH loaded AS (
    SELECT * FROM matches WHERE label_ts >= TIMESTAMP '2024-01-31'
),
stored AS (
    SELECT 'joined_' || region AS target, vol_inc, vol_out, quota_usage FROM loaded
    UNION ALL
    SELECT 'usage_union', vol_inc, vol_out, quota_usage FROM loaded
    UNION ALL
    SELECT 'usage_daily', sum(vol_inc), sum(vol_out), sum(quota_usage) FROM loaded
    GROUP BY msisdn, rat, application, application_category, client_ip, client_port, location, tag, provinsi,
        kabupaten, kecamatan, quota_name, quota_status, cgi, event_date
)
SELECT
    targets.target,
    count(stored.target) AS row_count,
    coalesce(sum(vol_inc), 0)::BIGINT AS vol_inc,
    coalesce(sum(vol_out), 0)::BIGINT AS vol_out,
    coalesce(sum(quota_usage), 0)::BIGINT AS quota_usage,
    CASE WHEN targets.region IS NULL THEN (SELECT max(event_date_hour) FROM loaded)
        ELSE (SELECT max(event_date_hour) FROM raw_flows WHERE label_ts >= TIMESTAMP '2024-01-31') END AS watermark
FROM targets LEFT JOIN stored ON stored.target = targets.target
GROUP BY targets.target, targets.region
