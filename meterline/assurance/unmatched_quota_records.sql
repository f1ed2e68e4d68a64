SELECT
    msisdn, time_text, provinsi, kabupaten, kecamatan, quota_name, quota_status, reserved_2, cgi, quota_usage,
    event_date, event_date_hour,
    coalesce(msisdn IN (SELECT msisdn FROM raw_flows), false) AS subscriber_has_flows
FROM records ANTI JOIN matches USING (record_id)
