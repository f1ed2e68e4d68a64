SELECT
    region, event_date_hour,
    coalesce(sum(bytes) FILTER (upper(rat) = '2G'), 0)::BIGINT AS bytes_2g,
    coalesce(sum(bytes) FILTER (upper(rat) = '3G'), 0)::BIGINT AS bytes_3g,
    coalesce(sum(bytes) FILTER (upper(rat) = '4G'), 0)::BIGINT AS bytes_4g,
    coalesce(sum(bytes) FILTER (upper(rat) = '5G'), 0)::BIGINT AS bytes_5g,
    (sum(bytes) - bytes_2g - bytes_3g - bytes_4g - bytes_5g)::BIGINT AS bytes_other,
    bytes_5g / nullif(sum(bytes), 0) AS share_5g
FROM flows
GROUP BY region, event_date_hour
