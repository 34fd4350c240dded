-- The watched records without a delivery in the minute after their arrival.
WITH records AS (
    SELECT DISTINCT topic, src_partition, src_offset, arrived_at, octet_length(record_value) AS nbytes
    FROM log_records
)
SELECT topic, src_partition, src_offset, arrived_at, arrived_at + INTERVAL 60 SECONDS AS deadline, nbytes
FROM records r
WHERE topic IN ('device.telemetry', 'account.profiles') AND nbytes IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM hub_deliveries d
    WHERE d.group_id = 'mirror-core' AND d.topic = r.topic AND d.src_partition = r.src_partition
        AND d.src_offset = r.src_offset AND d.enqueued_at BETWEEN r.arrived_at AND r.arrived_at + INTERVAL 60 SECONDS
)
