WITH keys AS (
    SELECT 'flowlog_' || region AS source,
        msisdn || '|' || timestamp_text || '|' || client_ip || '|' || client_port AS key_value
    FROM raw_flows
    UNION ALL
    SELECT 'quota_records', msisdn || '|' || time_text || '|' || coalesce(reserved_2, '0') FROM raw_records
    UNION ALL
    SELECT 'run_results', result_id FROM results
    UNION ALL
    SELECT 'cluster_apps', app_id FROM cluster_apps
),
repeated AS (
    SELECT source, key_value FROM keys GROUP BY source, key_value HAVING count(key_value) > 1
),
nulls AS (
    SELECT 'flowlog_north' AS source,
        count(*) - count(COLUMNS('tokenized_msisdn|timestamp_text|monitoring_key_tag|vol_inc|vol_out'))
    FROM flowlog_north
    UNION ALL BY NAME
    SELECT 'flowlog_south' AS source,
        count(*) - count(COLUMNS('tokenized_msisdn|timestamp_text|monitoring_key_tag|vol_inc|vol_out'))
    FROM flowlog_south
    UNION ALL BY NAME
    SELECT 'quota_records' AS source, count(*) - count(COLUMNS('tokenized_msisdn|time_text|quota_usage|event_date$'))
    FROM quota_records
),
checks AS (
    SELECT 'unique_' || source AS name, count(key_value) AS offenders
    FROM unnest(['flowlog_north', 'flowlog_south', 'quota_records', 'run_results', 'cluster_apps']) AS tables (source)
    LEFT JOIN repeated USING (source)
    GROUP BY source
    UNION ALL
    SELECT 'not_null_' || source || '_' || name, value FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (source)))
)
SELECT name, 'test' AS resource_type, if(offenders > 0, 'fail', 'pass') AS status, offenders::INTEGER AS rows_affected
FROM checks
