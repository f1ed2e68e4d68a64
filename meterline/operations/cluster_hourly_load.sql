WITH timed AS (
    SELECT app_id, coalesce(vcore_seconds, 0) AS used,
        try_strptime(started_time, '%Y-%m-%d %H:%M:%S') AS started,
        try_strptime(finished_time, '%Y-%m-%d %H:%M:%S') AS finished
    FROM cluster_apps
    WHERE strftime(started, '%Y-%m-%d %H:%M:%S') = started_time
        AND strftime(finished, '%Y-%m-%d %H:%M:%S') = finished_time
        AND finished > started
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY finished DESC, started DESC, used DESC) = 1
),
pieces AS (
    SELECT *, greatest(started, hour_ts) AS enters, least(finished, hour_ts + INTERVAL 1 HOUR) AS leaves
    FROM (SELECT *, unnest(range(date_trunc('hour', started), finished, INTERVAL 1 HOUR)) AS hour_ts FROM timed)
),
crowds AS (
    SELECT piece.*, count(*) AS running
    FROM pieces AS piece
    JOIN pieces AS other
        ON other.hour_ts = piece.hour_ts AND other.enters <= piece.enters AND piece.enters < other.leaves
    GROUP BY ALL
)
SELECT strftime(hour_ts, '%Y-%m-%d--%H') AS hour_label, count(*) AS apps, max(running) AS peak_apps,
    sum(used * (epoch(leaves) - epoch(enters)) / (epoch(finished) - epoch(started))) AS vcore_seconds
FROM crowds
GROUP BY hour_ts
