-- Each row with the size and MD5 of its value, tagged with its place and key.
SELECT topic, src_partition, src_offset, octet_length(record_value) AS nbytes, md5(record_value) AS body_md5,
       concat_ws('/', topic, src_partition, src_offset) AS origin, try(decode(record_key)) AS "key"
FROM log_records
