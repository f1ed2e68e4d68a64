SELECT
    job_id, coalesce(control_rows, 0) AS control_rows, coalesce(result_rows, 0) AS results, target, hour_label, status,
    CASE WHEN result_rows IS NULL THEN 'control_only' WHEN control_rows IS NULL THEN 'result_only' ELSE 'both' END
        AS link
FROM (
    SELECT lst_updtd_job_id AS job_id, count(*) AS control_rows, max(tgt_tbl_name) AS target,
        max(lst_tgt_prtn_hr_val) AS hour_label
    FROM (SELECT DISTINCT * FROM load_control)
    GROUP BY ALL
)
FULL JOIN (
    SELECT result_id AS job_id, count(*) AS result_rows,
        first(status ORDER BY completed_at DESC NULLS LAST, status DESC) AS status
    FROM (SELECT DISTINCT * FROM results)
    GROUP BY ALL
) USING (job_id)
WHERE job_id IS NOT NULL
