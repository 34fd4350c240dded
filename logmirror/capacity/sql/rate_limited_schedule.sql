-- Records given to batches one at a time, at most ten to a batch and partition.
WITH RECURSIVE queued AS MATERIALIZED (
    SELECT topic, src_partition, src_offset, row_number() OVER in_order AS place,
           max(floor(epoch_us(arrived_at) / 5000000)::BIGINT) OVER in_order AS ready
    FROM (SELECT DISTINCT topic, src_partition, src_offset, arrived_at FROM log_records)
    WINDOW in_order AS (PARTITION BY topic, src_partition ORDER BY src_offset)
),
slotted AS (
    SELECT *, ready AS batch, 1 AS taken FROM queued WHERE place = 1
    UNION ALL
    SELECT q.*, greatest(q.ready, s.batch + s.taken // 10),
           CASE WHEN q.ready > s.batch OR s.taken = 10 THEN 1 ELSE s.taken + 1 END
    FROM slotted s JOIN queued q ON q.topic = s.topic AND q.src_partition = s.src_partition AND q.place = s.place + 1
)
SELECT topic, src_partition, src_offset, to_timestamp(5 * batch) AS batch_start, batch - ready AS waited_batches
FROM slotted
