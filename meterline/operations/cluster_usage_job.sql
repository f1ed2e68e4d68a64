SELECT
    left(started_time, 10) AS day, app_user, application_type,
    count(*) AS apps,
    count(*) FILTER (finished_time = '1970-01-01 00:00:00') AS running,
    sum(elapsed_time) AS elapsed_minutes,
    coalesce(sum(memory_seconds), 0)::BIGINT AS memory_seconds,
    coalesce(sum(vcore_seconds), 0)::BIGINT AS vcore_seconds
FROM (
    SELECT * FROM cluster_apps
    QUALIFY row_number() OVER (
        PARTITION BY app_id
        ORDER BY elapsed_time DESC, finished_time DESC, vcore_seconds DESC NULLS LAST, memory_seconds DESC NULLS LAST,
            started_time DESC, app_user DESC, application_type DESC
    ) = 1
)
GROUP BY ALL
