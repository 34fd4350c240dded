-- The deliveries without a record in the log, by reason.
WITH bounds AS (
    SELECT topic, src_partition, start_offset, end_offset
    FROM partition_marks
    WHERE start_offset IS NOT NULL AND end_offset IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, src_partition ORDER BY polled_at DESC) = 1
)
SELECT group_id, topic, src_partition,
       CASE WHEN start_offset IS NULL THEN 'unknown_partition'
            WHEN src_offset < start_offset THEN 'expired'
            WHEN src_offset >= end_offset THEN 'beyond_end'
            WHEN compacted THEN 'compacted'
            ELSE 'unexplained' END AS reason,
       count(*) AS n_deliveries, count(DISTINCT src_offset) AS n_offsets,
       min(src_offset) AS min_offset, max(src_offset) AS max_offset
FROM hub_deliveries
ANTI JOIN log_records USING (topic, src_partition, src_offset)
LEFT JOIN bounds USING (topic, src_partition)
LEFT JOIN topic_formats USING (topic)
GROUP BY ALL
