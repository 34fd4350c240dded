-- Each record that has a value, once.
SELECT DISTINCT topic, src_partition, src_offset, arrived_at, octet_length(record_value) AS nbytes,
       md5(record_value) AS body_md5
FROM log_records
WHERE record_value IS NOT NULL
