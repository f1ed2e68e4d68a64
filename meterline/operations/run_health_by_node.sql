WITH ran AS (
    SELECT *, node.unique_id AS node_id, status IN ('error', 'fail') AS failed
    FROM (SELECT DISTINCT * FROM results)
    WHERE node.unique_id IS NOT NULL AND status <> 'skipped'
),
streaks AS (
    SELECT *,
        count(*) FILTER (NOT failed) OVER (
            PARTITION BY node_id ORDER BY completed_at NULLS FIRST, invocation_id, status
        ) AS streak
    FROM ran
)
SELECT node_id, count(*) AS results, count(*) FILTER (failed) AS failures, max(streak_length) AS longest_failure_streak,
    median(execution_time) AS median_seconds, max(execution_time) AS max_seconds,
    sum(rows_affected)::BIGINT AS rows_affected
FROM (SELECT *, count(*) FILTER (failed) OVER (PARTITION BY node_id, streak) AS streak_length FROM streaks)
GROUP BY node_id
