-- What a new group skips and delivers when it starts at the log's end.
WITH records AS (
    SELECT DISTINCT topic, src_partition, src_offset, arrived_at, octet_length(record_value) AS nbytes
    FROM log_records
),
starts AS (
    SELECT topic, src_partition, arg_max(end_offset, polled_at) AS from_offset
    FROM partition_marks
    WHERE end_offset IS NOT NULL AND polled_at <= TIMESTAMPTZ '2025-03-08 00:00:00+00'
    GROUP BY ALL
),
placed AS (
    SELECT *, coalesce(src_offset >= from_offset, true) AS unread
    FROM records LEFT JOIN starts USING (topic, src_partition)
)
SELECT topic, src_partition, from_offset, count(*) FILTER (NOT unread) AS n_skipped,
       count(*) FILTER (unread AND nbytes <= 262144) AS n_delivered,
       coalesce(sum(nbytes) FILTER (unread AND nbytes <= 262144), 0)::BIGINT AS delivered_bytes,
       coalesce(max(src_offset) FILTER (unread) + 1, from_offset) AS next_offset
FROM placed
GROUP BY topic, src_partition, from_offset
