SELECT *, joined_bytes / nullif(matched_bytes, 0) AS inflation
FROM (
    SELECT
        region, event_date_hour,
        count(*) AS flows,
        count(partners) AS matched_flows,
        coalesce(sum(partners), 0)::BIGINT AS matches,
        coalesce(sum(later_partners), 0)::BIGINT AS next_hour_matches,
        coalesce(sum(bytes) FILTER (partners > 0), 0)::BIGINT AS matched_bytes,
        coalesce(sum(bytes * partners), 0)::BIGINT AS joined_bytes
    FROM flows
    LEFT JOIN (
        SELECT flow_id, count(*) AS partners, count(*) FILTER (hours_later = 1) AS later_partners
        FROM matches
        GROUP BY flow_id
    ) USING (flow_id)
    GROUP BY region, event_date_hour
)
