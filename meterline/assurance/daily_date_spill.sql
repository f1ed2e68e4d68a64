SELECT day AS flow_day, event_date, count(*) AS matches, sum(bytes)::BIGINT AS bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM matches
GROUP BY day, event_date
