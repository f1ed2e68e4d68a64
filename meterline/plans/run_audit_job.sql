SELECT
    result_id, invocation_id, node.unique_id AS job_id, node.database_name AS database_name,
    node.schema_name AS schema_name, node.name AS name, node.resource_type AS resource_type, status,
    execution_time::FLOAT AS execution_time, rows_affected
FROM results
