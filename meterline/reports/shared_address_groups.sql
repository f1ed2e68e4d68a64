WITH RECURSIVE uses AS (
    SELECT * FROM (SELECT DISTINCT client_ip, day, msisdn FROM raw_flows WHERE msisdn <> '' AND client_ip <> '')
    QUALIFY count(*) OVER (PARTITION BY client_ip, day) <= 10
),
links AS (
    SELECT DISTINCT one.msisdn AS near, other.msisdn AS far FROM uses AS one JOIN uses AS other USING (client_ip, day)
),
reachable (msisdn, member) AS (
    SELECT msisdn, msisdn FROM raw_flows WHERE msisdn <> ''
    UNION
    SELECT far, member FROM reachable JOIN links ON near = msisdn AND member < far
)
SELECT msisdn, min(member) AS group_id, count(*) OVER (PARTITION BY min(member)) AS group_size
FROM reachable
GROUP BY msisdn
