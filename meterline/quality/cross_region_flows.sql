SELECT
    msisdn, timestamp_text, rat, application, application_category, vol_inc, vol_out, client_ip, client_port, location,
    monitoring_key_tag,
    min(event_date_hour) FILTER (region = 'north') AS north_hour,
    min(event_date_hour) FILTER (region = 'south') AS south_hour
FROM raw_flows
GROUP BY ALL
HAVING count(DISTINCT region) = 2
