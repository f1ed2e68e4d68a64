SELECT *, (sum(busy_bytes) OVER (PARTITION BY location, day))::BIGINT AS day_bytes
FROM (
    SELECT location, strftime(ts, '%Y-%m-%d') AS day, hour(ts)::INTEGER AS busy_hour, sum(bytes)::BIGINT AS busy_bytes,
        count(DISTINCT msisdn) AS busy_subscribers
    FROM flows
    WHERE location <> '' AND ts IS NOT NULL
    GROUP BY 1, 2, 3
)
QUALIFY row_number() OVER (PARTITION BY location, day ORDER BY busy_bytes DESC, busy_hour) = 1
