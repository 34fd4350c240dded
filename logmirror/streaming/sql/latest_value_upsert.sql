-- The newest record of each key of the compacted topics, unless it is a tombstone.
SELECT topic, src_partition, lower(hex(record_key)) AS key_hex, src_offset, octet_length(record_value) AS nbytes,
       md5(record_value) AS value_md5
FROM log_records JOIN topic_formats USING (topic)
WHERE compacted AND record_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, src_partition, record_key ORDER BY src_offset DESC) = 1
    AND record_value IS NOT NULL
