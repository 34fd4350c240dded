-- The last header of each name on every record that has a value.
WITH entries AS (
    SELECT topic, src_partition, src_offset, md5(record_value) AS plain_md5,
           unnest(headers) AS header, generate_subscripts(headers, 1) AS place
    FROM log_records
    WHERE record_value IS NOT NULL
)
SELECT topic, src_partition, src_offset, header.header_key AS property_name,
       try(decode(header.header_value)) AS property_value, plain_md5
FROM entries
WHERE header.header_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, src_partition, src_offset, header.header_key ORDER BY place DESC) = 1
