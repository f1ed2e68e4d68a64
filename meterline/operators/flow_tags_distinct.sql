SELECT
    region, msisdn, timestamp_text, rat, application, application_category, vol_inc, vol_out, client_ip, client_port,
    location, monitoring_key_tag, tag AS monitoring_key_tag_exploded, event_date_hour, ts AS timestamp_ts
FROM flow_tags
