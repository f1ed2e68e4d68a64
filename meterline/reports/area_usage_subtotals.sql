SELECT
    event_date,
    CASE grouping(provinsi, kabupaten, kecamatan)
        WHEN 0 THEN 'district' WHEN 1 THEN 'regency' WHEN 3 THEN 'province' ELSE 'nation'
    END AS area_level,
    provinsi, kabupaten, kecamatan,
    sum(bytes)::BIGINT AS bytes,
    coalesce(sum(quota_usage), 0)::BIGINT AS quota_usage,
    count(DISTINCT msisdn) AS subscribers
FROM matches
GROUP BY event_date, ROLLUP (provinsi, kabupaten, kecamatan)
