-- The records below a group's position that it never delivered.
WITH records AS (
    SELECT DISTINCT topic, src_partition, src_offset, arrived_at, octet_length(record_value) AS nbytes
    FROM log_records
),
positions AS (
    SELECT group_id, topic, src_partition, next_offset
    FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_id, topic, src_partition ORDER BY committed_at DESC, commit_id DESC) = 1
)
SELECT group_id, topic, src_partition, src_offset, arrived_at, nbytes,
       CASE WHEN nbytes IS NULL THEN 'null_value' WHEN nbytes > 262144 THEN 'oversize' ELSE 'lost' END AS reason
FROM positions
JOIN records USING (topic, src_partition)
ANTI JOIN hub_deliveries USING (group_id, topic, src_partition, src_offset)
WHERE src_offset < next_offset
