-- What is committed and what is blocked when the first day with an oversize value fails.
WITH records AS (
    SELECT DISTINCT topic, src_partition, src_offset, arrived_at, octet_length(record_value) AS nbytes
    FROM log_records
),
dated AS (
    SELECT *, (arrived_at AT TIME ZONE 'UTC')::DATE AS arrived_day,
           min(CASE WHEN nbytes > 262144 THEN arrived_day END) OVER () AS failed_day,
           coalesce(arrived_day < failed_day, true) AS completed
    FROM records
)
SELECT topic, src_partition, failed_day, max(src_offset) FILTER (completed) + 1 AS next_offset,
       count(*) FILTER (completed) AS n_committed, count(*) FILTER (NOT completed) AS n_blocked
FROM dated
GROUP BY ALL
