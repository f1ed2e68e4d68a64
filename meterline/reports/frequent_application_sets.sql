WITH contents AS (
    SELECT DISTINCT msisdn, day, application FROM raw_flows WHERE msisdn <> '' AND application <> ''
),
sizes AS (
    SELECT count(DISTINCT (msisdn, day)) AS all_baskets, greatest(2, ceil(all_baskets / 100)) AS needed FROM contents
),
singles AS (
    SELECT msisdn, day, [application] AS applications
    FROM contents
    QUALIFY count(*) OVER (PARTITION BY application) >= (SELECT needed FROM sizes)
),
doubles AS (
    SELECT msisdn, day, list_concat(stem.applications, more.applications) AS members
    FROM singles AS stem JOIN singles AS more USING (msisdn, day)
    WHERE more.applications[1] > stem.applications[-1]
    QUALIFY count(*) OVER (PARTITION BY members) >= (SELECT needed FROM sizes)
),
triples AS (
    SELECT msisdn, day, list_concat(members, applications) AS grown
    FROM doubles JOIN singles USING (msisdn, day)
    WHERE applications[1] > members[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT needed FROM sizes)
),
quadruples AS (
    SELECT msisdn, day, list_concat(grown, applications) AS members
    FROM triples JOIN singles USING (msisdn, day)
    WHERE applications[1] > grown[-1]
    QUALIFY count(*) OVER (PARTITION BY members) >= (SELECT needed FROM sizes)
)
SELECT applications, len(applications)::INTEGER AS set_size, count(*) AS baskets,
    count(*) / (SELECT all_baskets FROM sizes) AS support
FROM (FROM singles UNION ALL FROM doubles UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY applications
