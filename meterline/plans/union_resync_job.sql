WITH loaded AS (
    SELECT event_date_hour, label_ts < due_ts AS in_first_load
    FROM matches JOIN targets USING (region)
    WHERE event_date_hour >= '2024-01-31--00'
)
SELECT event_date_hour, count(*) FILTER (in_first_load) AS rows_before, count(*) AS rows_after
FROM loaded
WHERE event_date_hour <= (SELECT max(event_date_hour) FROM loaded WHERE in_first_load)
GROUP BY event_date_hour
HAVING rows_before < rows_after
