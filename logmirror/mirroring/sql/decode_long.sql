-- The keys and values that are declared as integers, as signed big-endian numbers.
SELECT DISTINCT topic, src_partition, src_offset,
       CASE WHEN key_format = 'long' AND octet_length(record_key) = 8 THEN record_key::BIT::BIGINT END AS key_long,
       CASE WHEN value_format = 'long' AND octet_length(record_value) = 8
            THEN record_value::BIT::BIGINT END AS value_long,
       coalesce(key_format = 'long' AND octet_length(record_key) <> 8, false) AS bad_key,
       coalesce(value_format = 'long' AND octet_length(record_value) <> 8, false) AS bad_value
FROM log_records JOIN topic_formats USING (topic)
WHERE 'long' IN (key_format, value_format)
