-- Each group's distance from the ends of its partitions, and its pending records.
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
bounds AS (
    SELECT topic, src_partition, start_offset, end_offset
    FROM partition_marks
    WHERE start_offset IS NOT NULL AND end_offset IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, src_partition ORDER BY polled_at DESC) = 1
),
lags AS (
    SELECT group_id, topic, src_partition, next_offset,
           CASE WHEN end_offset IS NOT NULL
                THEN greatest(end_offset - coalesce(next_offset, start_offset), 0) END AS offset_lag,
           CASE WHEN end_offset IS NOT NULL
                THEN greatest(start_offset - coalesce(next_offset, start_offset), 0) END AS expired_offsets
    FROM positions LEFT JOIN bounds USING (topic, src_partition)
)
SELECT g.*, count(src_offset) AS n_pending, coalesce(sum(nbytes), 0)::BIGINT AS pending_bytes,
       min(arrived_at) AS oldest_pending_at
FROM lags g
LEFT JOIN records r
    ON r.topic = g.topic AND r.src_partition = g.src_partition AND coalesce(src_offset >= next_offset, true)
GROUP BY ALL
