-- Every record and delivery of each group and partition, by what became of it.
WITH records AS (
    SELECT DISTINCT topic, src_partition, src_offset, arrived_at, octet_length(record_value) AS nbytes
    FROM log_records
),
positions AS (
    SELECT group_id, topic, src_partition, next_offset
    FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_id, topic, src_partition ORDER BY committed_at DESC, commit_id DESC) = 1
),
counts AS (
    SELECT group_id, topic, src_partition, src_offset, count(*) AS n FROM hub_deliveries GROUP BY ALL
),
readers AS (
    SELECT group_id, topic, src_partition FROM counts UNION SELECT group_id, topic, src_partition FROM positions
),
log_side AS (
    SELECT group_id, topic, src_partition, next_offset, count(src_offset) AS n_records,
           count(*) FILTER (n = 1) AS n_once, count(*) FILTER (n > 1) AS n_repeated,
           count(src_offset) FILTER (n IS NULL AND src_offset < next_offset) AS n_missing,
           count(src_offset) FILTER (n IS NULL AND (src_offset < next_offset) IS NOT TRUE) AS n_pending
    FROM readers
    LEFT JOIN positions USING (group_id, topic, src_partition)
    LEFT JOIN records USING (topic, src_partition)
    LEFT JOIN counts USING (group_id, topic, src_partition, src_offset)
    GROUP BY ALL
),
hub_side AS (
    SELECT group_id, topic, src_partition, count(*) FILTER (arrived_at IS NULL) AS n_orphans, sum(n) AS n_deliveries
    FROM counts LEFT JOIN records USING (topic, src_partition, src_offset)
    GROUP BY ALL
)
SELECT log_side.*, coalesce(n_orphans, 0) AS n_orphans, coalesce(n_deliveries, 0)::BIGINT AS n_deliveries
FROM log_side LEFT JOIN hub_side USING (group_id, topic, src_partition)
