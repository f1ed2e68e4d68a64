SELECT * EXCLUDE (region, monitoring_key_tag),
    'etl_user' AS load_user, 'run1' AS wrkflw_exec_id, 'run1.usage_union' AS job_id
FROM joined
WHERE event_date_hour >= (SELECT strftime(due_ts, '%Y-%m-%d--%H') FROM targets WHERE target = 'usage_union')
