-- Each row with the size and MD5 of its value.
SELECT topic, src_partition, src_offset, octet_length(record_value) AS nbytes, md5(record_value) AS body_md5
FROM log_records
