-- Records by how many of their deliveries are the first with their body.
WITH judged AS (
    SELECT *, row_number() OVER (PARTITION BY hub_name, body ORDER BY enqueued_at, delivery_id) = 1 AS kept
    FROM hub_deliveries
    WHERE body IS NOT NULL
),
records AS (
    SELECT hub_name, count(*) AS deliveries, count(*) FILTER (kept) AS times_kept
    FROM judged
    GROUP BY hub_name, group_id, topic, src_partition, src_offset
)
SELECT hub_name, sum(deliveries)::BIGINT AS n_deliveries, count(*) AS n_records, sum(times_kept)::BIGINT AS n_kept,
       count(*) FILTER (times_kept = 0) AS n_lost, count(*) FILTER (times_kept > 1) AS n_kept_again
FROM records
GROUP BY ALL
