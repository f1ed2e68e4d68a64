SELECT
    tgt_tbl_name,
    strftime(loaded, '%Y-%m-%d--%H') AS watermark,
    strftime(due - INTERVAL 1 HOUR, '%Y-%m-%d--%H') AS hour_minus,
    strftime(due, '%Y-%m-%d--%H') AS hour_current,
    strftime(due + INTERVAL 1 HOUR, '%Y-%m-%d--%H') AS hour_plus
FROM (
    SELECT tgt_tbl_name, max(label_ts) AS loaded,
        coalesce(max(label_ts) + INTERVAL 1 HOUR, TIMESTAMP '2024-01-31') AS due
    FROM control
    GROUP BY tgt_tbl_name
)
