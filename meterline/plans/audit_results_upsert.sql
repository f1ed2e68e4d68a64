SELECT result_id, status, execution_time, rows_affected, completed_at
FROM results
WHERE result_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY result_id ORDER BY completed_at DESC NULLS LAST, status DESC, execution_time DESC, rows_affected DESC
) = 1
