SELECT
    msisdn, monitoring_key, day,
    coalesce(carried, 0)::BIGINT AS flow_bytes,
    coalesce(charged, 0)::BIGINT AS quota_bytes,
    (coalesce(carried, 0) - coalesce(charged, 0))::BIGINT AS difference,
    CASE
        WHEN charged IS NULL THEN 'flows_only'
        WHEN carried IS NULL THEN 'quota_only'
        WHEN 20 * abs(carried - charged) <= abs(charged) THEN 'agree'
        ELSE 'differ'
    END AS verdict
FROM (SELECT msisdn, tag AS monitoring_key, day, sum(bytes) AS carried FROM flow_tags GROUP BY ALL)
FULL JOIN (
    SELECT msisdn, reserved_2 AS monitoring_key, day, sum(coalesce(quota_usage, 0)) AS charged FROM records GROUP BY ALL
) USING (msisdn, monitoring_key, day)
WHERE msisdn <> ''
