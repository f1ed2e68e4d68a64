SELECT *, bytes / nullif(sum(bytes) OVER (PARTITION BY quota_name), 0) AS share
FROM (
    SELECT quota_name, application_category, sum(bytes)::BIGINT AS bytes, count(DISTINCT msisdn) AS subscribers,
        coalesce(sum(bytes) FILTER (quota_status = 'EXHAUSTED'), 0)::BIGINT AS exhausted_bytes
    FROM matches
    GROUP BY quota_name, application_category
)
