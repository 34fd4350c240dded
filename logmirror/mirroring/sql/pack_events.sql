-- Each partition packed from end to end, one event at a time.
WITH RECURSIVE records AS (
    SELECT DISTINCT topic, src_partition, src_offset, arrived_at, octet_length(record_value) AS nbytes
    FROM log_records
),
events AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY topic, src_partition) AS chain,
           row_number() OVER (PARTITION BY topic, src_partition ORDER BY src_offset) AS place
    FROM records
    WHERE nbytes IS NOT NULL
),
packed AS (
    SELECT *, 0::BIGINT AS packet_id, nbytes AS fill FROM events WHERE place = 1
    UNION ALL
    SELECT e.*, p.packet_id + (p.fill + e.nbytes > 262144)::INT,
           CASE WHEN p.fill + e.nbytes > 262144 THEN e.nbytes ELSE p.fill + e.nbytes END
    FROM packed p JOIN events e ON e.chain = p.chain AND e.place = p.place + 1
)
SELECT topic, src_partition, src_offset, nbytes, packet_id, nbytes > 262144 AS oversize
FROM packed
