-- The log packed one event at a time under each batch duration and packet limit.
WITH RECURSIVE records AS (
    SELECT DISTINCT topic, src_partition, src_offset, arrived_at, octet_length(record_value) AS nbytes
    FROM log_records
),
trials AS (
    SELECT *, floor(epoch_us(arrived_at) / (1000000::BIGINT * batch_seconds)) AS batch,
           unnest([16384, 262144, 1048576]) AS max_bytes
    FROM (SELECT *, unnest([5, 60, 3600]) AS batch_seconds FROM records)
),
events AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY batch_seconds, max_bytes, batch, topic, src_partition) AS chain,
           row_number() OVER (
               PARTITION BY batch_seconds, max_bytes, batch, topic, src_partition ORDER BY src_offset) AS place
    FROM trials
    WHERE nbytes IS NOT NULL
),
packed AS (
    SELECT *, 0::BIGINT AS packet_id, nbytes AS fill FROM events WHERE place = 1
    UNION ALL
    SELECT e.*, p.packet_id + (p.fill + e.nbytes > e.max_bytes)::INT,
           CASE WHEN p.fill + e.nbytes > e.max_bytes THEN e.nbytes ELSE p.fill + e.nbytes END
    FROM packed p JOIN events e ON e.chain = p.chain AND e.place = p.place + 1
)
SELECT batch_seconds, max_bytes, topic, count(DISTINCT (chain, packet_id)) FILTER (nbytes <= max_bytes) AS n_packets,
       count(*) FILTER (nbytes > max_bytes) AS n_oversize,
       coalesce(sum(nbytes) FILTER (nbytes <= max_bytes), 0)::BIGINT AS packed_bytes,
       packed_bytes / nullif(n_packets * max_bytes, 0) AS mean_fill
FROM packed
GROUP BY batch_seconds, max_bytes, topic
