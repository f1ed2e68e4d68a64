SELECT
    msisdn, time_text, provinsi, kabupaten, kecamatan, quota_name, quota_status, reserved_2, cgi, quota_usage,
    event_date, event_date_hour,
    concat_ws(
        ',',
        CASE WHEN coalesce(msisdn, '') = '' THEN 'no_subscriber' END,
        CASE WHEN ts IS NULL OR label_ts IS NULL THEN 'bad_time' END,
        CASE WHEN coalesce(quota_usage, -1) < 0 THEN 'bad_usage' END,
        CASE WHEN event_date IS NULL OR strftime(ts, '%Y-%m-%d') <> event_date THEN 'bad_date' END
    ) AS faults
FROM raw_records
WHERE faults <> ''
