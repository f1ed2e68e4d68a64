SELECT
    monitoring_key,
    count(carried) AS subscribers,
    count(*) FILTER (charged IS NULL) AS uncharged_subscribers,
    coalesce(sum(carried), 0)::BIGINT AS flow_bytes,
    coalesce(sum(carried) FILTER (charged IS NULL), 0)::BIGINT AS uncharged_bytes,
    coalesce(sum(charged), 0)::BIGINT AS quota_bytes,
    quota_bytes / nullif(flow_bytes, 0) AS coverage
FROM (SELECT msisdn, tag AS monitoring_key, sum(bytes) AS carried FROM flow_tags GROUP BY msisdn, tag)
FULL JOIN (
    SELECT msisdn, reserved_2 AS monitoring_key, sum(coalesce(quota_usage, 0)) AS charged
    FROM records
    GROUP BY msisdn, reserved_2
) USING (msisdn, monitoring_key)
WHERE msisdn <> ''
GROUP BY monitoring_key
