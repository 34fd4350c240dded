-- The true number of undelivered values, which a bitmap summary finds in full.
WITH records AS (
    SELECT DISTINCT topic, src_partition, src_offset, arrived_at, octet_length(record_value) AS nbytes
    FROM log_records
),
firsts AS (
    SELECT group_id, topic, src_partition, src_offset, min(enqueued_at) AS enqueued_at
    FROM hub_deliveries
    GROUP BY ALL
)
SELECT group_id, topic, count(nbytes) AS n_records, count(nbytes) FILTER (enqueued_at IS NULL) AS approx_undelivered
FROM (SELECT DISTINCT group_id, topic FROM hub_deliveries)
LEFT JOIN records USING (topic)
LEFT JOIN firsts USING (group_id, topic, src_partition, src_offset)
GROUP BY ALL
