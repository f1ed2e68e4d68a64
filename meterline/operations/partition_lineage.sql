WITH partitions AS (
    SELECT region, event_date_hour, count(*) AS row_count FROM matches GROUP BY ALL
),
recorded AS (
    SELECT partitions.*, max(lst_updtd_job_id) AS job_id
    FROM partitions
    LEFT JOIN load_control ON tgt_tbl_name = 'joined_' || region AND lst_tgt_prtn_hr_val = event_date_hour
    GROUP BY ALL
)
SELECT recorded.*, status, execution_time
FROM recorded LEFT JOIN results ON result_id = job_id
QUALIFY row_number() OVER (
    PARTITION BY region, event_date_hour ORDER BY completed_at DESC NULLS LAST, status DESC, execution_time DESC
) = 1
