WITH totals AS (
    SELECT application, day, label_ts::DATE AS date, sum(bytes)::BIGINT AS bytes, count(DISTINCT msisdn) AS subscribers
    FROM flows
    WHERE application IS NOT NULL AND label_ts IS NOT NULL
    GROUP BY ALL
)
SELECT today.* EXCLUDE (date), yesterday.bytes AS previous_bytes,
    (today.bytes - yesterday.bytes) / nullif(yesterday.bytes, 0) AS growth
FROM totals AS today
LEFT JOIN totals AS yesterday ON yesterday.application = today.application AND yesterday.date = today.date - 1
