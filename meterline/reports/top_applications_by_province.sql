SELECT event_date, provinsi,
    (row_number() OVER (PARTITION BY event_date, provinsi ORDER BY bytes DESC, application))::INTEGER AS place,
    application, bytes, subscribers
FROM (
    SELECT event_date, provinsi, application, sum(bytes)::BIGINT AS bytes, count(DISTINCT msisdn) AS subscribers
    FROM matches
    WHERE application IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
