SELECT
    region, event_date_hour,
    count(*) FILTER (abs(hours_later) <= 1) AS rows_before,
    count(*) FILTER (abs(hours_later) > 1) AS rows_added,
    count(*) AS rows_after,
    (sum(bytes) FILTER (abs(hours_later) > 1))::BIGINT AS bytes_added
FROM pairs
GROUP BY region, event_date_hour
HAVING rows_added > 0
