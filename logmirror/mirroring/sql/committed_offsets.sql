-- The position that each written batch has earned, and when all that it covers had reached the hub.
WITH batches AS (
    SELECT group_id, topic, src_partition, batch_id,
           max(max(src_offset) + 1) OVER (PARTITION BY group_id, topic, src_partition ORDER BY batch_id) AS next_offset,
           max(enqueued_at) AS batch_end
    FROM hub_deliveries
    GROUP BY group_id, topic, src_partition, batch_id
),
arrivals AS (
    SELECT group_id, topic, src_partition, src_offset, min(enqueued_at) AS first_at
    FROM hub_deliveries
    GROUP BY ALL
)
SELECT group_id, topic, src_partition, batch_id, next_offset, greatest(batch_end, max(first_at)) AS written_at
FROM batches JOIN arrivals USING (group_id, topic, src_partition)
WHERE src_offset < next_offset
GROUP BY group_id, topic, src_partition, batch_id, next_offset, batch_end
