SELECT region, day, reason, count(*) AS flows, sum(bytes)::BIGINT AS bytes
FROM (
    SELECT *,
        CASE
            WHEN flow_id IN (SELECT flow_id FROM matches) THEN 'matched'
            WHEN msisdn IS NULL THEN 'no_subscriber'
            WHEN ts IS NULL OR label_ts IS NULL THEN 'bad_time'
            WHEN monitoring_key_tag IS NULL THEN 'no_tag'
            WHEN msisdn NOT IN (SELECT msisdn FROM records WHERE msisdn IS NOT NULL) THEN 'unknown_subscriber'
            WHEN flow_id NOT IN (
                SELECT flow_id FROM flow_tags AS f SEMI JOIN records AS r ON f.msisdn = r.msisdn AND tag = reserved_2
            ) THEN 'unknown_tag'
            ELSE 'out_of_window'
        END AS reason
    FROM flows
)
GROUP BY region, day, reason
