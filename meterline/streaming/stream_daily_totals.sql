SELECT event_date, provinsi, quota_name, application_category, count(*) AS matches, sum(vol_inc)::BIGINT AS vol_inc,
    sum(vol_out)::BIGINT AS vol_out, sum(quota_usage)::BIGINT AS quota_usage
FROM matches
GROUP BY ALL
