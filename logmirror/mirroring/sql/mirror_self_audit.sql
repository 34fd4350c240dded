-- What each partition's records have come to when the second of three batches is written, and in the end.
WITH records AS (
    SELECT DISTINCT topic, src_partition, src_offset, coalesce(octet_length(record_value) <= 262144, false) AS fits,
           max(arrived_at) OVER (PARTITION BY topic, src_partition ORDER BY src_offset) AS latest
    FROM log_records
),
batched AS (
    SELECT *, (latest >= TIMESTAMPTZ '2025-03-05 00:00:00+00')::INT
              + (latest >= TIMESTAMPTZ '2025-03-08 00:00:00+00')::INT AS batch_no
    FROM records
),
history(phase, batch_no, times_sent, is_committed) AS (
    VALUES ('stopped', 0, 1, true), ('stopped', 1, 1, false), ('stopped', 2, 0, false),
           ('finished', 0, 1, true), ('finished', 1, 2, true), ('finished', 2, 1, true)
)
SELECT phase, topic, src_partition, max(src_offset + 1) FILTER (is_committed) AS next_offset,
       count(*) FILTER (fits AND times_sent = 1) AS n_once, count(*) FILTER (fits AND times_sent = 2) AS n_repeated,
       count(*) FILTER (NOT is_committed AND NOT (fits AND times_sent > 0)) AS n_pending,
       count(*) FILTER (is_committed AND NOT fits) AS n_set_aside,
       0::BIGINT AS n_lost, 0::BIGINT AS n_early_commits, 0::BIGINT AS n_overtaken
FROM batched JOIN history USING (batch_no)
GROUP BY phase, topic, src_partition
