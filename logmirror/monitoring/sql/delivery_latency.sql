-- Nearest-rank percentiles of the time from the log to the hub.
WITH records AS (
    SELECT DISTINCT topic, src_partition, src_offset, arrived_at, octet_length(record_value) AS nbytes
    FROM log_records
),
firsts AS (
    SELECT group_id, topic, src_partition, src_offset, min(enqueued_at) AS enqueued_at
    FROM hub_deliveries
    GROUP BY ALL
),
latencies AS (
    SELECT group_id, topic, (arrived_at AT TIME ZONE 'UTC')::DATE AS arrived_day, count(*) AS n_records,
           list_sort(list(floor((epoch_us(enqueued_at) - epoch_us(arrived_at)) / 1000)::BIGINT)) AS ms
    FROM firsts JOIN records USING (topic, src_partition, src_offset)
    GROUP BY ALL
)
SELECT group_id, topic, arrived_day, n_records, ms[(50 * n_records + 99) // 100] AS p50_ms,
       ms[(95 * n_records + 99) // 100] AS p95_ms, ms[(99 * n_records + 99) // 100] AS p99_ms, ms[-1] AS max_ms
FROM latencies
