SELECT msisdn, day, reserved_2, quota_name, count(*) AS flows, coalesce(sum(vol_inc), 0)::BIGINT AS vol_inc,
    coalesce(sum(vol_out), 0)::BIGINT AS vol_out
FROM flows
LEFT JOIN (
    SELECT flow_id, reserved_2, quota_name
    FROM matches
    QUALIFY row_number() OVER (
        PARTITION BY flow_id ORDER BY abs(epoch(ts) - epoch(record_ts)), record_ts, reserved_2, quota_name NULLS LAST
    ) = 1
) USING (flow_id)
GROUP BY msisdn, day, reserved_2, quota_name
