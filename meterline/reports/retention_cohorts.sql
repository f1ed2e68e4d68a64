WITH active_days AS (
    SELECT *, min(date) OVER (PARTITION BY msisdn) AS cohort
    FROM (SELECT DISTINCT msisdn, label_ts::DATE AS date FROM raw_flows WHERE msisdn <> '' AND label_ts IS NOT NULL)
),
grid AS (
    SELECT *, unnest(generate_series(0, (SELECT max(date) FROM active_days) - cohort))::INTEGER AS day_offset
    FROM (SELECT cohort, count(DISTINCT msisdn) AS cohort_size FROM active_days GROUP BY cohort)
)
SELECT strftime(grid.cohort, '%Y-%m-%d') AS cohort_day, day_offset, cohort_size, count(msisdn) AS active,
    count(msisdn) / cohort_size AS retention
FROM grid LEFT JOIN active_days ON active_days.cohort = grid.cohort AND date = grid.cohort + day_offset
GROUP BY grid.cohort, day_offset, cohort_size
