-- Each unread record's place in its group's queue, against the time that it has left in the log.
WITH positions AS (
    SELECT group_id, topic, src_partition, next_offset
    FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_id, topic, src_partition ORDER BY committed_at DESC, commit_id DESC
    ) = 1
),
queued AS (
    SELECT group_id, topic, src_partition, arrived_at + INTERVAL 168 HOURS AS expires_at,
           (epoch_us(expires_at) - (SELECT epoch_us(max(arrived_at)) FROM log_records)) / 1e6 AS seconds_left,
           row_number() OVER (PARTITION BY group_id, topic, src_partition ORDER BY src_offset) AS place
    FROM (SELECT DISTINCT topic, src_partition, src_offset, arrived_at FROM log_records)
    JOIN positions USING (topic, src_partition)
    WHERE next_offset IS NULL OR src_offset >= next_offset
)
SELECT group_id, topic, src_partition, count(*) AS n_pending, count(*) FILTER (seconds_left <= 0) AS n_overdue,
       min(expires_at) AS first_expiry, max(place / seconds_left) FILTER (seconds_left > 0) AS needed_per_second
FROM queued
GROUP BY ALL
