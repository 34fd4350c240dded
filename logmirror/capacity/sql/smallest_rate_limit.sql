-- The records of any stretch of batches must fit into that stretch and twelve batches more.
WITH queued AS MATERIALIZED (
    SELECT topic, src_partition, src_offset, row_number() OVER in_order AS place,
           max(floor(epoch_us(arrived_at) / 5000000)::BIGINT) OVER in_order AS ready
    FROM (SELECT DISTINCT topic, src_partition, src_offset, arrived_at FROM log_records)
    WINDOW in_order AS (PARTITION BY topic, src_partition ORDER BY src_offset)
),
batches AS (
    SELECT topic, src_partition, ready, count(*) AS n, min(place) AS first_place, max(place) AS last_place
    FROM queued
    GROUP BY ALL
)
SELECT topic, src_partition, max(b.last_place) AS n_records, max(b.n) AS peak_ready,
       max((b.last_place - a.first_place) // (b.ready - a.ready + 13) + 1) AS min_limit
FROM batches a JOIN batches b USING (topic, src_partition)
WHERE a.ready <= b.ready
GROUP BY ALL
