SELECT msisdn, reserved_2, time_text, quota_name, quota_status, quota_usage, cgi
FROM records
WHERE msisdn <> '' AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY msisdn, reserved_2
    ORDER BY ts DESC, quota_usage DESC NULLS LAST, quota_status DESC NULLS LAST, quota_name DESC NULLS LAST,
        cgi DESC NULLS LAST
) = 1
