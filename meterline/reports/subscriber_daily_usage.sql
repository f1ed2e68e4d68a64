SELECT
    msisdn, day,
    count(*) AS flows,
    coalesce(sum(vol_inc), 0)::BIGINT AS vol_inc,
    coalesce(sum(vol_out), 0)::BIGINT AS vol_out,
    count(DISTINCT event_date_hour) AS active_hours,
    count(DISTINCT application) AS applications,
    first(application ORDER BY application_bytes DESC, application) FILTER (application IS NOT NULL) AS top_application
FROM (SELECT *, sum(bytes) OVER (PARTITION BY msisdn, day, application) AS application_bytes FROM flows)
WHERE msisdn <> ''
GROUP BY msisdn, day
