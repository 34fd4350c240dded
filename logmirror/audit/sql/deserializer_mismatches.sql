-- Null, empty and ill-formed keys and values per topic.
WITH sides AS (
    SELECT topic, src_partition, src_offset, arrived_at, 'key' AS side, record_key AS data, key_format AS format
    FROM log_records LEFT JOIN topic_formats USING (topic)
    UNION
    SELECT topic, src_partition, src_offset, arrived_at, 'value', record_value, value_format
    FROM log_records LEFT JOIN topic_formats USING (topic)
),
judged AS (
    SELECT *, CASE WHEN data IS NULL THEN false
                   WHEN format = 'long' THEN octet_length(data) <> 8
                   WHEN format = 'string' THEN try(decode(data)) IS NULL
                   ELSE false END AS bad
    FROM sides
)
SELECT topic, side, CASE WHEN format IN ('string', 'long') THEN format ELSE 'bytes' END AS declared_format,
       count(*) AS n_records, count(*) FILTER (data IS NULL) AS n_null,
       count(*) FILTER (octet_length(data) = 0) AS n_empty, count(*) FILTER (bad) AS n_bad,
       min(arrived_at) FILTER (bad) AS first_bad_at
FROM judged
GROUP BY ALL
