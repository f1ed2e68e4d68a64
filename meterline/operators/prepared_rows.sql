-- The parsed, distinct and matched rows that the SQL statements of all queries start from.
WITH raw_flows AS (
    SELECT
        * EXCLUDE (tokenized_msisdn),
        tokenized_msisdn AS msisdn,
        CASE WHEN regexp_full_match(timestamp_text, '[0-9]{8}([01][0-9]|2[0-3])([0-5][0-9]){2}')
            AND timestamp_text NOT LIKE '0000%' THEN try_strptime(timestamp_text, '%Y%m%d%H%M%S') END AS ts,
        CASE WHEN regexp_full_match(event_date_hour, '[0-9]{4}-[0-9]{2}-[0-9]{2}--([01][0-9]|2[0-3])')
            AND event_date_hour NOT LIKE '0000%' THEN try_strptime(event_date_hour, '%Y-%m-%d--%H') END AS label_ts,
        left(event_date_hour, 10) AS day,
        coalesce(vol_inc, 0) + coalesce(vol_out, 0) AS bytes
    FROM (SELECT 'north' AS region, * FROM flowlog_north UNION ALL SELECT 'south', * FROM flowlog_south)
),
raw_records AS (
    SELECT
        * EXCLUDE (tokenized_msisdn),
        tokenized_msisdn AS msisdn,
        CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
            AND time_text NOT LIKE '0000%' THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS ts,
        CASE WHEN regexp_full_match(event_date_hour, '[0-9]{4}-[0-9]{2}-[0-9]{2}--([01][0-9]|2[0-3])')
            AND event_date_hour NOT LIKE '0000%' THEN try_strptime(event_date_hour, '%Y-%m-%d--%H') END AS label_ts,
        left(event_date_hour, 10) AS day
    FROM quota_records
),
flows AS (
    SELECT *, row_number() OVER (ORDER BY flow) AS flow_id FROM (SELECT DISTINCT * FROM raw_flows) AS flow
),
flow_tags AS (
    SELECT *, unnest(list_distinct(string_split(monitoring_key_tag, ','))) AS tag FROM flows
),
records AS (
    SELECT *, row_number() OVER (ORDER BY record) AS record_id
    FROM (SELECT DISTINCT * REPLACE (coalesce(reserved_2, '0') AS reserved_2) FROM raw_records) AS record
),
pairs AS (
    SELECT
        f.*, f.tag AS monitoring_key_tag_exploded,
        r.provinsi, r.kabupaten, r.kecamatan, r.quota_name, r.quota_status, r.reserved_2, r.cgi, r.quota_usage,
        r.event_date, r.record_id, r.ts AS record_ts, date_diff('hour', f.label_ts, r.label_ts) AS hours_later
    FROM flow_tags AS f
    JOIN records AS r ON f.msisdn = r.msisdn AND f.tag = r.reserved_2 AND abs(epoch(f.ts) - epoch(r.ts)) <= 3600
    WHERE f.label_ts IS NOT NULL AND r.label_ts IS NOT NULL
),
matches AS (
    SELECT * FROM pairs WHERE abs(hours_later) <= 1
),
joined AS (
    SELECT
        region, msisdn, rat, application, application_category, vol_inc, vol_out, client_ip, client_port, location,
        monitoring_key_tag, monitoring_key_tag_exploded, provinsi, kabupaten, kecamatan, quota_name, quota_status,
        reserved_2, cgi, quota_usage, event_date, event_date_hour
    FROM matches
),
moves AS (
    SELECT msisdn, lag(location) OVER w AS from_cell, location AS to_cell, epoch(ts) - epoch(lag(ts) OVER w) AS seconds
    FROM (
        SELECT msisdn, ts, min(location) AS location
        FROM raw_flows
        WHERE msisdn <> '' AND location <> '' AND ts IS NOT NULL
        GROUP BY msisdn, ts
    )
    WINDOW w AS (PARTITION BY msisdn ORDER BY ts)
    QUALIFY from_cell <> to_cell
),
control AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(lst_tgt_prtn_hr_val, '[0-9]{4}-[0-9]{2}-[0-9]{2}--([01][0-9]|2[0-3])')
            AND lst_tgt_prtn_hr_val NOT LIKE '0000%' THEN try_strptime(lst_tgt_prtn_hr_val, '%Y-%m-%d--%H')
        END AS label_ts
    FROM load_control
),
targets AS (
    SELECT target, region, coalesce(max(label_ts) + INTERVAL 1 HOUR, TIMESTAMP '2024-01-31') AS due_ts,
        max(label_ts) AS watermark_ts
    FROM (
        VALUES ('joined_north', 'north'), ('joined_south', 'south'), ('usage_union', NULL), ('usage_daily', NULL)
    ) AS names (target, region)
    LEFT JOIN control ON tgt_tbl_name = target
    GROUP BY target, region
),
results AS (
    SELECT
        * REPLACE (make_timestamp(epoch_us(completed_at)) AS completed_at),
        invocation_id || '.' || node.unique_id AS result_id,
        coalesce(adapter_response.rows_affected, 0) AS rows_affected
    FROM run_results
)
