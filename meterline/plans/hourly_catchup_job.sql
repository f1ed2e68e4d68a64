WITH pending AS (
    SELECT target, region,
        unnest(generate_series(due_ts, (SELECT max(label_ts) FROM raw_flows), INTERVAL 1 HOUR)) AS label_ts
    FROM targets
    WHERE region IS NOT NULL
)
SELECT
    target AS tgt_tbl_name,
    strftime(label_ts, '%Y-%m-%d--%H') AS lst_tgt_prtn_hr_val,
    strftime(label_ts, '%Y-%m-%d') AS lst_tgt_prtn_dt_val,
    'run1.' || target AS lst_updtd_job_id,
    count(flow_id) AS rows_written
FROM pending LEFT JOIN matches USING (region, label_ts)
GROUP BY target, label_ts
