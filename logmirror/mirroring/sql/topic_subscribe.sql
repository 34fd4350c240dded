-- The size of each topic that a job lists.
WITH records AS (
    SELECT DISTINCT topic, src_partition, src_offset, arrived_at, octet_length(record_value) AS nbytes
    FROM log_records
),
listed AS (
    SELECT DISTINCT job_id, topic
    FROM (SELECT job_id, unnest(string_split(topics, ',')) AS topic FROM mirror_jobs)
    WHERE topic <> ''
)
SELECT job_id, topic, count(DISTINCT src_partition) AS n_partitions, count(src_offset) AS n_records,
       coalesce(sum(nbytes), 0)::BIGINT AS value_bytes,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM listed LEFT JOIN records USING (topic)
GROUP BY ALL
