-- The commits below their predecessor, and the records between the two.
WITH records AS (
    SELECT DISTINCT topic, src_partition, src_offset, arrived_at, octet_length(record_value) AS nbytes
    FROM log_records
),
rewinds AS (
    SELECT *, lag(next_offset) OVER (
        PARTITION BY group_id, topic, src_partition ORDER BY committed_at, commit_id) AS previous_offset
    FROM (SELECT DISTINCT * FROM offset_commits WHERE next_offset IS NOT NULL)
    QUALIFY next_offset < previous_offset
)
SELECT commit_id, group_id, c.topic, c.src_partition, committed_at, previous_offset, next_offset,
       count(src_offset) AS n_records, coalesce(sum(nbytes), 0)::BIGINT AS n_bytes
FROM rewinds c
LEFT JOIN records r
    ON r.topic = c.topic AND r.src_partition = c.src_partition
    AND src_offset >= next_offset AND src_offset < previous_offset
GROUP BY ALL
