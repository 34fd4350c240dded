-- Each row with the size and MD5 of its JSON envelope.
WITH events AS (
    SELECT topic, src_partition, src_offset,
           '{"key":' || coalesce('"' || to_base64(record_key) || '"', 'null')
           || ',"value":' || coalesce('"' || to_base64(record_value) || '"', 'null') || '}' AS body
    FROM log_records
)
SELECT topic, src_partition, src_offset, strlen(body) AS nbytes, md5(body) AS body_md5,
       concat_ws('/', topic, src_partition, src_offset) AS source
FROM events
