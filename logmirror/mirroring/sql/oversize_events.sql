-- The records that fit no packet.
WITH records AS (
    SELECT DISTINCT topic, src_partition, src_offset, arrived_at, octet_length(record_value) AS nbytes
    FROM log_records
)
SELECT topic, src_partition, src_offset, nbytes, arrived_at, nbytes - 262144 AS excess_bytes
FROM records
WHERE nbytes > 262144
