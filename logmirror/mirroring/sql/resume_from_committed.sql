-- The records at or above each group's position.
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
SELECT group_id, topic, src_partition, src_offset, arrived_at, nbytes
FROM (SELECT DISTINCT group_id, topic FROM offset_commits)
JOIN records USING (topic)
LEFT JOIN positions USING (group_id, topic, src_partition)
WHERE next_offset IS NULL OR src_offset >= next_offset
