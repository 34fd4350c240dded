-- The offsets that first arrived after a higher one.
WITH firsts AS (
    SELECT group_id, topic, src_partition, src_offset, min(enqueued_at) AS enqueued_at
    FROM hub_deliveries
    GROUP BY ALL
),
compared AS (
    SELECT *, min(enqueued_at) OVER (
        PARTITION BY group_id, topic, src_partition ORDER BY src_offset
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS higher_at
    FROM firsts
)
SELECT group_id, topic, src_partition, count(*) AS n_records,
       count(*) FILTER (higher_at < enqueued_at) AS n_overtaken,
       min(src_offset) FILTER (higher_at < enqueued_at) AS first_overtaken_offset,
       max((epoch_us(enqueued_at) - epoch_us(higher_at)) // 1000) FILTER (higher_at < enqueued_at) AS max_delay_ms
FROM compared
GROUP BY ALL
