-- Repeated deliveries by what they share with the delivery just before.
WITH duplicates AS (
    SELECT *,
           CASE WHEN send_id = lag(send_id) OVER in_time THEN 'send_retry'
                WHEN batch_id = lag(batch_id) OVER in_time THEN 'task_retry'
                ELSE 'batch_replay' END AS cause,
           floor((epoch_us(enqueued_at) - epoch_us(lag(enqueued_at) OVER in_time)) / 1000)::BIGINT AS delay_ms
    FROM hub_deliveries
    WINDOW in_time AS (PARTITION BY group_id, topic, src_partition, src_offset ORDER BY enqueued_at, delivery_id)
    QUALIFY row_number() OVER in_time > 1
)
SELECT group_id, topic, cause, count(*) AS n_duplicates, count(DISTINCT (src_partition, src_offset)) AS n_records,
       coalesce(sum(octet_length(body)), 0)::BIGINT AS wasted_bytes, max(delay_ms) AS max_delay_ms
FROM duplicates
GROUP BY ALL
