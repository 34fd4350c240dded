-- The offsets of each five-second batch in each partition.
SELECT to_timestamp(5 * floor(epoch_us(arrived_at) / 5000000)) AS batch_start, topic, src_partition,
       min(src_offset) AS from_offset, max(src_offset) + 1 AS until_offset, count(DISTINCT src_offset) AS n_records
FROM log_records
GROUP BY ALL
