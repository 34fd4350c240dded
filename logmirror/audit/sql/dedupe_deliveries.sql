-- Each group's first delivery of each record.
SELECT group_id, topic, src_partition, src_offset, delivery_id, enqueued_at, md5(body) AS body_md5,
       count(*) OVER (PARTITION BY group_id, topic, src_partition, src_offset) AS n_deliveries
FROM hub_deliveries
QUALIFY row_number() OVER (
    PARTITION BY group_id, topic, src_partition, src_offset ORDER BY enqueued_at, delivery_id) = 1
