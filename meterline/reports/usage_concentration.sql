WITH banded AS (
    SELECT total, 1 + 100 * (row_number() OVER (ORDER BY total DESC, msisdn) - 1) // count(*) OVER () AS band
    FROM (SELECT msisdn, sum(bytes)::BIGINT AS total FROM flows WHERE msisdn <> '' GROUP BY msisdn)
)
SELECT band::INTEGER AS band, count(*) AS subscribers, sum(total)::BIGINT AS bytes, min(total) AS min_bytes,
    max(total) AS max_bytes,
    sum(sum(total)) OVER (ORDER BY band) / nullif(sum(sum(total)) OVER (), 0) AS cumulative_share
FROM banded
GROUP BY band
