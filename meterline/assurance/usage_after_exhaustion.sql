SELECT f.msisdn, tag AS monitoring_key, count(*) AS flows, sum(bytes)::BIGINT AS bytes, min(f.ts) AS first_ts,
    max(f.ts) AS last_ts
FROM (SELECT * FROM flow_tags WHERE msisdn <> '' AND ts IS NOT NULL) AS f
ASOF JOIN (
    SELECT msisdn, reserved_2, ts, count(*) FILTER (quota_status = 'EXHAUSTED') AS exhausted
    FROM records
    WHERE ts IS NOT NULL
    GROUP BY ALL
) AS r ON f.msisdn = r.msisdn AND tag = reserved_2 AND f.ts > r.ts
WHERE exhausted > 0
GROUP BY f.msisdn, tag
