-- Each hub partition's first delivery that a consumer leaving the source still needs, and what lies around it.
WITH positions AS (
    SELECT topic, src_partition,
           coalesce(min(src_offset) FILTER (arrived_at >= TIMESTAMPTZ '2025-03-08 00:00:00+00'), max(src_offset) + 1)
           AS next_offset
    FROM log_records
    GROUP BY ALL
),
classified AS (
    SELECT hub_name, hub_partition, delivery_id, enqueued_at, coalesce(src_offset < next_offset, false) AS was_read,
           NOT coalesce(src_offset < next_offset, false) AND row_number() OVER (
               PARTITION BY hub_name, topic, src_partition, src_offset ORDER BY enqueued_at, delivery_id) = 1 AS needed
    FROM hub_deliveries LEFT JOIN positions USING (topic, src_partition)
),
placed AS (
    SELECT *, count(*) FILTER (needed) OVER (
                  PARTITION BY hub_name, hub_partition ORDER BY enqueued_at, delivery_id) AS n_so_far
    FROM classified
)
SELECT hub_name, hub_partition, min(delivery_id) FILTER (needed AND n_so_far = 1) AS start_delivery_id,
       min(enqueued_at) FILTER (needed) AS start_at, count(*) FILTER (n_so_far = 0) AS n_skipped,
       count(*) FILTER (needed) AS n_needed, count(*) FILTER (n_so_far > 0 AND was_read) AS n_already_read,
       count(*) FILTER (n_so_far > 0 AND NOT was_read AND NOT needed) AS n_duplicates
FROM placed
GROUP BY hub_name, hub_partition
