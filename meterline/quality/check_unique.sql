SELECT source, key_value, count(*) AS occurrences
FROM (
    SELECT 'flowlog_' || region AS source,
        msisdn || '|' || timestamp_text || '|' || client_ip || '|' || client_port AS key_value
    FROM raw_flows
    UNION ALL
    SELECT 'quota_records', msisdn || '|' || time_text || '|' || coalesce(reserved_2, '0') FROM raw_records
    UNION ALL
    SELECT 'run_results', result_id FROM results
    UNION ALL
    SELECT 'cluster_apps', app_id FROM cluster_apps
)
WHERE key_value IS NOT NULL
GROUP BY source, key_value
HAVING count(*) > 1
