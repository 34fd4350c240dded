-- The offsets between two instants, and what becomes of the records there.
WITH records AS (
    SELECT DISTINCT topic, src_partition, src_offset, arrived_at, octet_length(record_value) AS nbytes
    FROM log_records
),
ranges AS (
    SELECT topic, src_partition,
           min(src_offset) FILTER (created_at >= TIMESTAMPTZ '2025-03-04 00:00:00+00') AS from_offset,
           coalesce(min(src_offset) FILTER (created_at >= TIMESTAMPTZ '2025-03-08 00:00:00+00'),
                    max(src_offset) + 1) AS until_offset
    FROM log_records
    GROUP BY ALL
)
SELECT g.topic, g.src_partition, from_offset, until_offset, count(*) FILTER (nbytes <= 262144) AS n_delivered,
       coalesce(sum(nbytes) FILTER (nbytes <= 262144), 0)::BIGINT AS delivered_bytes,
       count(src_offset) FILTER (nbytes IS NULL OR nbytes > 262144) AS n_set_aside
FROM ranges g
LEFT JOIN records r
    ON r.topic = g.topic AND r.src_partition = g.src_partition
    AND src_offset >= from_offset AND src_offset < until_offset
WHERE from_offset IS NOT NULL
GROUP BY ALL
