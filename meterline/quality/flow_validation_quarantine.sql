SELECT
    region,
    event_date_hour,
    CASE
        WHEN coalesce(msisdn, '') = '' THEN 'no_subscriber'
        WHEN ts IS NULL OR label_ts IS NULL THEN 'bad_time'
        WHEN coalesce(monitoring_key_tag, '') = '' THEN 'no_tag'
        WHEN coalesce(vol_inc, -1) < 0 OR coalesce(vol_out, -1) < 0 THEN 'bad_volume'
        ELSE 'ok'
    END AS verdict,
    count(*) AS row_count,
    sum(bytes)::BIGINT AS bytes
FROM raw_flows
GROUP BY ALL
