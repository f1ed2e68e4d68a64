WITH daily AS (
    SELECT DISTINCT
        msisdn, rat, application, application_category, client_ip, client_port, location, tag, provinsi,
        kabupaten, kecamatan, quota_name, quota_status, cgi, event_date
    FROM matches
)
SELECT name, 'spark_catalog' AS database_name, schema_name, kind, row_count
FROM (
    VALUES
        ('stg_flow_north', 'dev_processed_temp', 'view', (SELECT count(*) FROM flowlog_north)),
        ('stg_flow_south', 'dev_processed_temp', 'view', (SELECT count(*) FROM flowlog_south)),
        ('stg_quota', 'dev_processed_temp', 'view', (SELECT count(*) FROM quota_records)),
        ('joined_north', 'dev_processed_temp', 'table', (SELECT count(*) FROM matches WHERE region = 'north')),
        ('joined_south', 'dev_processed_temp', 'table', (SELECT count(*) FROM matches WHERE region = 'south')),
        ('usage_union', 'processed_temp', 'table', (SELECT count(*) FROM matches)),
        ('usage_daily', 'processed_target', 'table', (SELECT count(*) FROM daily))
) AS models (name, schema_name, kind, row_count)
