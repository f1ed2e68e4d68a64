WITH copies AS (
    SELECT 'flowlog_' || region AS source, event_date_hour, count(*) AS copies,
        [msisdn, timestamp_text, rat, application, application_category, vol_inc::TEXT, vol_out::TEXT, client_ip,
            client_port::TEXT, location, monitoring_key_tag] AS content
    FROM raw_flows
    GROUP BY ALL
    UNION ALL
    SELECT 'quota_records', event_date_hour, count(*),
        [msisdn, provinsi, kabupaten, kecamatan, time_text, quota_name, quota_status, coalesce(reserved_2, '0'), cgi,
            quota_usage::TEXT, event_date]
    FROM raw_records
    GROUP BY ALL
)
SELECT source, event_date_hour, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
    (sum(copies) - count(*))::BIGINT AS exact_repeats, count(*) FILTER (sending > 1) AS resent_rows
FROM (SELECT *, row_number() OVER (PARTITION BY source, content ORDER BY event_date_hour) AS sending FROM copies)
GROUP BY source, event_date_hour
