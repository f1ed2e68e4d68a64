WITH strata AS (
    SELECT msisdn, first(provinsi ORDER BY reports DESC, provinsi) AS provinsi
    FROM (SELECT msisdn, provinsi, count(*) AS reports FROM raw_records WHERE provinsi IS NOT NULL GROUP BY ALL)
    WHERE msisdn <> ''
    GROUP BY msisdn
),
panel AS (
    SELECT *, count(*) OVER (PARTITION BY provinsi) AS stratum_size
    FROM strata
    QUALIFY row_number() OVER (PARTITION BY provinsi ORDER BY sha256(msisdn)) <= ceil(stratum_size / 10)
)
SELECT panel.*, stratum_size / ceil(stratum_size / 10) AS weight, count(region) AS flow_rows
FROM panel LEFT JOIN raw_flows USING (msisdn)
GROUP BY ALL
