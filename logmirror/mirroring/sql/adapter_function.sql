-- Each row with the size and MD5 of key|value, and its creation time.
WITH events AS (
    SELECT *, coalesce(record_key, ''::BLOB) || '|'::BLOB || coalesce(record_value, ''::BLOB) AS body
    FROM log_records
)
SELECT topic, src_partition, src_offset, octet_length(body) AS nbytes, md5(body) AS body_md5,
       floor(epoch_us(created_at) / 1000)::BIGINT::VARCHAR AS created_ms
FROM events
