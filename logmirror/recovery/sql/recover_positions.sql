-- The first deliverable record that each group skipped, and the deliveries from there on.
WITH records AS (
    SELECT DISTINCT topic, src_partition, src_offset, arrived_at, octet_length(record_value) AS nbytes
    FROM log_records
),
highs AS (
    SELECT group_id, topic, src_partition, max(src_offset) + 1 AS high_offset FROM hub_deliveries GROUP BY ALL
),
skipped AS (
    SELECT group_id, topic, src_partition, min(src_offset) AS first_skipped
    FROM highs
    JOIN records USING (topic, src_partition)
    ANTI JOIN hub_deliveries USING (group_id, topic, src_partition, src_offset)
    WHERE nbytes <= 262144 AND src_offset < high_offset
    GROUP BY ALL
)
SELECT group_id, topic, src_partition, high_offset, coalesce(first_skipped, high_offset) AS safe_offset,
       count(DISTINCT src_offset) FILTER (src_offset >= first_skipped) AS n_redelivered
FROM highs
LEFT JOIN skipped USING (group_id, topic, src_partition)
JOIN hub_deliveries USING (group_id, topic, src_partition)
GROUP BY ALL
