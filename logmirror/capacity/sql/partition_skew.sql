-- Each partition's load against its topic's mean, and its most frequent key.
WITH records AS (
    SELECT DISTINCT topic, src_partition, src_offset, lower(hex(record_key)) AS key_hex,
           octet_length(record_value) AS nbytes
    FROM log_records
),
loads AS (
    SELECT topic, src_partition, count(src_offset) AS n_records, coalesce(sum(nbytes), 0)::BIGINT AS n_bytes
    FROM (SELECT topic, src_partition FROM records UNION SELECT topic, src_partition FROM partition_marks)
    LEFT JOIN records USING (topic, src_partition)
    GROUP BY ALL
),
top_keys AS (
    SELECT topic, src_partition, key_hex, count(*) AS n
    FROM records
    WHERE key_hex IS NOT NULL
    GROUP BY topic, src_partition, key_hex
    QUALIFY row_number() OVER (PARTITION BY topic, src_partition ORDER BY n DESC, key_hex) = 1
)
SELECT loads.*, n_bytes / nullif(avg(n_bytes) OVER (PARTITION BY topic), 0) AS load_ratio,
       key_hex AS top_key_hex, coalesce(n, 0) AS top_key_records
FROM loads LEFT JOIN top_keys USING (topic, src_partition)
