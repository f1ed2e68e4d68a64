WITH visited AS (
    SELECT msisdn, location, count(*) FILTER (hour(hour_ts) NOT BETWEEN 8 AND 17) AS by_night,
        count(*) FILTER (hour(hour_ts) BETWEEN 8 AND 17) AS by_day
    FROM (SELECT DISTINCT msisdn, location, date_trunc('hour', ts) AS hour_ts FROM raw_flows)
    WHERE msisdn <> '' AND location <> '' AND hour_ts IS NOT NULL
    GROUP BY msisdn, location
)
SELECT
    msisdn,
    first(location ORDER BY by_night DESC, location) FILTER (by_night > 0) AS home_cell,
    max(by_night) AS home_visits,
    first(location ORDER BY by_day DESC, location) FILTER (by_day > 0) AS work_cell,
    max(by_day) AS work_visits
FROM visited
GROUP BY msisdn
