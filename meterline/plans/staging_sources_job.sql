SELECT source, event_date_hour, count(*) AS row_count, count(DISTINCT msisdn) AS subscribers,
    sum(volume)::BIGINT AS volume
FROM (
    SELECT 'flowlog_' || region AS source, event_date_hour, msisdn, bytes AS volume FROM raw_flows
    UNION ALL
    SELECT 'quota_records', event_date_hour, msisdn, coalesce(quota_usage, 0) FROM raw_records
)
GROUP BY source, event_date_hour
