-- The committed but undelivered values of each group, and which of them can be sent.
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
SELECT group_id, topic, src_partition, count(*) AS n_missing, count(*) FILTER (nbytes <= 262144) AS n_resent,
       coalesce(sum(nbytes) FILTER (nbytes <= 262144), 0)::BIGINT AS resent_bytes,
       count(*) FILTER (nbytes > 262144) AS n_set_aside
FROM positions
JOIN records USING (topic, src_partition)
ANTI JOIN hub_deliveries USING (group_id, topic, src_partition, src_offset)
WHERE src_offset < next_offset AND nbytes IS NOT NULL
GROUP BY ALL
