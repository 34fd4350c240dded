-- Each group's overdue spans, merged where they overlap or touch.
WITH records AS (
    SELECT DISTINCT topic, src_partition, src_offset, arrived_at, octet_length(record_value) AS nbytes
    FROM log_records
),
firsts AS (
    SELECT group_id, topic, src_partition, src_offset, min(enqueued_at) AS enqueued_at
    FROM hub_deliveries
    GROUP BY ALL
),
spans AS (
    SELECT *, arrived_at + INTERVAL 120 SECONDS AS due_at
    FROM firsts JOIN records USING (topic, src_partition, src_offset)
    WHERE enqueued_at > due_at
),
marked AS (
    SELECT *, coalesce(due_at > max(enqueued_at) OVER (
        PARTITION BY group_id ORDER BY due_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM spans
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY group_id ORDER BY due_at) AS stall FROM marked
)
SELECT group_id, min(due_at) AS stall_start, max(enqueued_at) AS stall_end, count(*) AS n_records,
       count(DISTINCT (topic, src_partition)) AS n_partitions
FROM numbered
GROUP BY group_id, stall
