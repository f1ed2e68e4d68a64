SELECT
    msisdn, rat, application, application_category, sum(vol_inc)::BIGINT AS vol_inc, sum(vol_out)::BIGINT AS vol_out,
    client_ip, client_port, location, monitoring_key_tag_exploded, provinsi, kabupaten, kecamatan, quota_name,
    quota_status, reserved_2, cgi, sum(quota_usage)::BIGINT AS quota_usage, event_date,
    count(DISTINCT event_date_hour <= '2024-02-02--20')::INTEGER AS batches
FROM matches
GROUP BY ALL
