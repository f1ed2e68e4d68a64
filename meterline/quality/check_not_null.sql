SELECT source, column_name, msisdn, time_text, event_date_hour
FROM (
    SELECT 'flowlog_' || region AS source, msisdn, timestamp_text AS time_text, event_date_hour,
        unnest(['tokenized_msisdn', 'timestamp_text', 'monitoring_key_tag', 'vol_inc', 'vol_out']) AS column_name,
        unnest([msisdn IS NULL, timestamp_text IS NULL, monitoring_key_tag IS NULL, vol_inc IS NULL, vol_out IS NULL])
            AS missing
    FROM raw_flows
    UNION ALL
    SELECT 'quota_records', msisdn, time_text, event_date_hour,
        unnest(['tokenized_msisdn', 'time_text', 'quota_usage', 'event_date']),
        unnest([msisdn IS NULL, time_text IS NULL, quota_usage IS NULL, event_date IS NULL])
    FROM raw_records
)
WHERE missing
