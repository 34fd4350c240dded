-- Distinct records per topic and hour of producer time.
WITH records AS (
    SELECT DISTINCT topic, src_partition, src_offset, arrived_at, octet_length(record_value) AS nbytes,
           to_timestamp(3600 * floor(epoch_us(coalesce(created_at, arrived_at)) / 3600000000)) AS hour_start
    FROM log_records
)
SELECT topic, hour_start, count(*) AS n_records, coalesce(sum(nbytes), 0)::BIGINT AS n_bytes,
       count(*) FILTER (nbytes IS NULL) AS n_tombstones,
       count(*) FILTER (arrived_at > hour_start + INTERVAL 70 MINUTES) AS n_late
FROM records
GROUP BY ALL
