SELECT region, msisdn, timestamp_text, tag AS monitoring_key, application, bytes, event_date_hour
FROM flow_tags ANTI JOIN matches USING (flow_id, tag)
WHERE msisdn IS NOT NULL AND ts IS NOT NULL AND label_ts IS NOT NULL
