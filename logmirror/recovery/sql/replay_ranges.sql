-- The longest runs of undelivered neighbours among the deliverable records.
WITH records AS (
    SELECT DISTINCT topic, src_partition, src_offset, arrived_at, octet_length(record_value) AS nbytes
    FROM log_records
),
firsts AS (
    SELECT group_id, topic, src_partition, src_offset, min(enqueued_at) AS enqueued_at
    FROM hub_deliveries
    GROUP BY ALL
),
ranked AS (
    SELECT group_id, topic, src_partition, src_offset, nbytes, enqueued_at IS NOT NULL AS delivered,
           row_number() OVER in_order AS place, lead(src_offset) OVER in_order IS NULL AS is_last
    FROM (SELECT DISTINCT group_id, topic, src_partition FROM hub_deliveries)
    JOIN records USING (topic, src_partition)
    LEFT JOIN firsts USING (group_id, topic, src_partition, src_offset)
    WHERE nbytes <= 262144
    WINDOW in_order AS (PARTITION BY group_id, topic, src_partition ORDER BY src_offset)
),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY group_id, topic, src_partition ORDER BY src_offset) AS run
    FROM ranked
    WHERE NOT delivered
)
SELECT group_id, topic, src_partition, min(src_offset) AS from_offset, max(src_offset) + 1 AS until_offset,
       count(*) AS n_records, sum(nbytes)::BIGINT AS n_bytes, bool_or(is_last) AS is_tail
FROM runs
GROUP BY group_id, topic, src_partition, run
