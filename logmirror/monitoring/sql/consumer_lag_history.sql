-- The lag at every poll, under the commit then in force, by hour.
WITH moves AS (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (PARTITION BY group_id, topic, src_partition, committed_at ORDER BY commit_id DESC) = 1
),
polls AS (
    SELECT DISTINCT group_id, topic, src_partition, polled_at, end_offset
    FROM partition_marks
    JOIN (SELECT DISTINCT group_id, topic, src_partition FROM offset_commits) USING (topic, src_partition)
    WHERE end_offset IS NOT NULL
),
lags AS (
    SELECT p.*, greatest(end_offset - next_offset, 0) AS behind
    FROM polls p
    ASOF JOIN moves m
        ON m.group_id = p.group_id AND m.topic = p.topic AND m.src_partition = p.src_partition
        AND p.polled_at >= m.committed_at
    WHERE next_offset IS NOT NULL
)
SELECT group_id, topic, src_partition, to_timestamp(3600 * floor(epoch_us(polled_at) / 3600000000)) AS hour_start,
       count(*) AS n_polls, max(behind) AS max_lag, arg_max(behind, polled_at) AS last_lag
FROM lags
GROUP BY ALL
