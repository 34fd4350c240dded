-- The backlog of the resumed group in each partition of its topics.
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
backlog AS (
    SELECT records.*, next_offset AS stored_offset, coalesce(src_offset >= next_offset, true) AS unread
    FROM records
    LEFT JOIN (SELECT * FROM positions WHERE group_id = 'mirror-core') USING (topic, src_partition)
    WHERE topic IN ('device.telemetry', 'account.profiles', 'app.logs')
)
SELECT topic, src_partition, stored_offset, count(*) FILTER (unread) AS n_read,
       count(*) FILTER (unread AND nbytes <= 262144) AS n_delivered,
       coalesce(sum(nbytes) FILTER (unread AND nbytes <= 262144), 0)::BIGINT AS delivered_bytes,
       coalesce(max(src_offset) FILTER (unread) + 1, stored_offset) AS next_offset
FROM backlog
GROUP BY topic, src_partition, stored_offset
