-- The hub partitions of each key's first deliveries, and the changes between them.
WITH firsts AS (
    SELECT group_id, topic, src_partition, src_offset, (hub_name, hub_partition) AS place
    FROM hub_deliveries
    QUALIFY row_number() OVER (
        PARTITION BY group_id, topic, src_partition, src_offset ORDER BY enqueued_at, delivery_id) = 1
),
keyed AS (
    SELECT *, lag(place) OVER (PARTITION BY group_id, topic, src_partition, record_key ORDER BY src_offset) AS previous
    FROM firsts
    JOIN (SELECT DISTINCT topic, src_partition, src_offset, record_key FROM log_records)
        USING (topic, src_partition, src_offset)
    WHERE record_key IS NOT NULL
)
SELECT group_id, topic, src_partition, lower(hex(record_key)) AS key_hex, count(*) AS n_records,
       count(DISTINCT place) AS n_places, count(*) FILTER (previous <> place) AS n_switches
FROM keyed
GROUP BY ALL
