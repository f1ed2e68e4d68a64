WITH versions AS (
    SELECT *, 'before' AS version FROM matches
    UNION ALL
    SELECT *, 'after' FROM matches
    WHERE label_ts + to_hours(hours_later) NOT BETWEEN TIMESTAMP '2024-02-02 23:00:00' AND TIMESTAMP '2024-02-03 01:00:00'
),
stored AS (
    SELECT version, unnest(['joined_' || region, 'usage_union']) AS target, event_date_hour AS partition_value,
        vol_inc, vol_out, quota_usage
    FROM versions
    UNION ALL
    SELECT version, 'usage_daily', event_date, sum(vol_inc), sum(vol_out), sum(quota_usage) FROM versions
    GROUP BY version, msisdn, rat, application, application_category, client_ip, client_port, location, tag, provinsi,
        kabupaten, kecamatan, quota_name, quota_status, cgi, event_date
)
SELECT
    target, partition_value,
    count(*) FILTER (version = 'before') AS rows_before,
    count(*) FILTER (version = 'after') AS rows_after,
    coalesce(sum(vol_inc) FILTER (version = 'after'), 0)::BIGINT AS vol_inc,
    coalesce(sum(vol_out) FILTER (version = 'after'), 0)::BIGINT AS vol_out,
    coalesce(sum(quota_usage) FILTER (version = 'after'), 0)::BIGINT AS quota_usage
FROM stored
GROUP BY target, partition_value
