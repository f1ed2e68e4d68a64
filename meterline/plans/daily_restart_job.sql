SELECT
    event_date,
    sum(union_rows)::BIGINT AS union_rows,
    count(*) AS daily_rows,
    coalesce(sum(vol_inc), 0)::BIGINT AS vol_inc,
    coalesce(sum(vol_out), 0)::BIGINT AS vol_out,
    coalesce(sum(quota_usage), 0)::BIGINT AS quota_usage
FROM (
    SELECT event_date, count(*) AS union_rows, sum(vol_inc) AS vol_inc, sum(vol_out) AS vol_out,
        sum(quota_usage) AS quota_usage
    FROM matches
    GROUP BY event_date_hour <= '2024-02-02--20', msisdn, rat, application, application_category, client_ip,
        client_port, location, tag, provinsi, kabupaten, kecamatan, quota_name, quota_status, cgi, event_date
)
GROUP BY event_date
