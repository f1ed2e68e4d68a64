SELECT joined.*, 'etl_user' AS load_user, 'run1' AS wrkflw_exec_id, 'run1.' || target AS job_id
FROM joined
JOIN targets ON joined.region = targets.region AND event_date_hour = strftime(due_ts, '%Y-%m-%d--%H')
