SELECT
    msisdn, time_text, provinsi, kabupaten, kecamatan, quota_name, quota_status, reserved_2, cgi, quota_usage,
    event_date, event_date_hour, ts AS time_ts
FROM records
