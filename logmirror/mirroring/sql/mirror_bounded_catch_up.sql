-- Each partition cut into four equal shares of its records.
WITH records AS (
    SELECT DISTINCT topic, src_partition, src_offset, arrived_at, octet_length(record_value) AS nbytes
    FROM log_records
),
shares AS (
    SELECT *, (row_number() OVER (PARTITION BY topic, src_partition ORDER BY src_offset) - 1)
              // ((count(*) OVER (PARTITION BY topic, src_partition) + 3) // 4) AS batch_no
    FROM records
)
SELECT batch_no, topic, src_partition, min(src_offset) AS from_offset, max(src_offset) + 1 AS next_offset,
       count(*) AS n_read, count(*) FILTER (nbytes <= 262144) AS n_delivered,
       coalesce(sum(nbytes) FILTER (nbytes <= 262144), 0)::BIGINT AS delivered_bytes
FROM shares
GROUP BY ALL
