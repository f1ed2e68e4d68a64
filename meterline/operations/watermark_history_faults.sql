WITH steps AS (
    SELECT *,
        date_diff('hour', lag(label_ts) OVER (PARTITION BY tgt_tbl_name ORDER BY label_ts), label_ts) AS step
    FROM control
)
SELECT
    tgt_tbl_name,
    count(*) AS control_rows,
    count(*) - count(label_ts) AS invalid_rows,
    count(DISTINCT label_ts) FILTER (step = 0) AS repeated_hours,
    coalesce(date_diff('hour', min(label_ts), max(label_ts)) + 1 - count(DISTINCT label_ts), 0) AS skipped_hours,
    greatest(max(step) - 1, 0) AS longest_skip,
    strftime(max(label_ts), '%Y-%m-%d--%H') AS watermark,
    date_diff('hour', max(label_ts), (SELECT max(label_ts) FROM control)) AS lag_hours
FROM steps
GROUP BY tgt_tbl_name
