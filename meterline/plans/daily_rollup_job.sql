SELECT
    msisdn, rat, application, application_category, sum(vol_inc)::BIGINT AS vol_inc, sum(vol_out)::BIGINT AS vol_out,
    client_ip, client_port, location, monitoring_key_tag_exploded, provinsi, kabupaten, kecamatan, quota_name,
    quota_status, reserved_2, cgi, sum(quota_usage)::BIGINT AS quota_usage, event_date,
    'etl_user' AS load_user, 'run1' AS wrkflw_exec_id, 'run1.usage_daily' AS job_id
FROM matches
WHERE label_ts >= (SELECT due_ts FROM targets WHERE target = 'usage_daily')
GROUP BY ALL
