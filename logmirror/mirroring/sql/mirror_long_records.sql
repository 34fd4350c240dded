-- What becomes of each record of the integer topic.
WITH decoded AS (
    SELECT DISTINCT topic, src_partition, src_offset,
           CASE WHEN octet_length(record_key) = 8 THEN record_key::BIT::BIGINT END AS key_long,
           CASE WHEN octet_length(record_value) = 8 THEN record_value::BIT::BIGINT END AS value_long,
           CASE WHEN octet_length(record_key) <> 8 THEN 'bad_key'
                WHEN octet_length(record_value) <> 8 THEN 'bad_value'
                WHEN record_value IS NULL THEN 'null_value'
                ELSE 'delivered' END AS status
    FROM log_records
    WHERE topic = 'meter.counts'
)
SELECT *, CASE WHEN status = 'delivered' THEN concat(key_long, '=', value_long) END AS body_text
FROM decoded
