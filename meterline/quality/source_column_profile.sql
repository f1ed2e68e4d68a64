WITH flow_texts AS (
    SELECT 'flowlog_north' AS source, COLUMNS(*)::TEXT FROM flowlog_north
    UNION ALL
    SELECT 'flowlog_south', COLUMNS(*)::TEXT FROM flowlog_south
),
record_texts AS (
    SELECT 'quota_records' AS source, COLUMNS(*)::TEXT FROM quota_records
),
frequencies AS (
    SELECT source, column_name, content, count(*) AS frequency
    FROM (
        FROM flow_texts UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (source))))
        UNION ALL
        FROM record_texts UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (source))))
    )
    GROUP BY ALL
    UNION ALL
    SELECT unnest(['flowlog_north', 'flowlog_south']), column_name, NULL, 0 FROM (DESCRIBE flowlog_north)
    UNION ALL
    SELECT 'quota_records', column_name, NULL, 0 FROM (DESCRIBE quota_records)
)
SELECT
    source,
    column_name,
    sum(frequency)::BIGINT AS row_count,
    coalesce(sum(frequency) FILTER (content IS NULL), 0)::BIGINT AS nulls,
    coalesce(sum(frequency) FILTER (content = ''), 0)::BIGINT AS empties,
    count(content) AS distinct_values,
    max(length(content))::INTEGER AS max_length,
    first(content ORDER BY frequency DESC, content) FILTER (content IS NOT NULL) AS top_value,
    coalesce(max(frequency) FILTER (content IS NOT NULL), 0) AS top_count
FROM frequencies
GROUP BY source, column_name
