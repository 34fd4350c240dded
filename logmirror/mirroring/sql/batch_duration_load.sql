-- The heaviest micro-batch of each job.
WITH records AS (
    SELECT DISTINCT topic, src_partition, src_offset, arrived_at, octet_length(record_value) AS nbytes
    FROM log_records
),
listed AS (
    SELECT DISTINCT job_id, topic
    FROM (SELECT job_id, unnest(string_split(topics, ',')) AS topic FROM mirror_jobs)
    WHERE topic <> ''
),
timed AS (
    SELECT job_id,
           CASE WHEN regexp_full_match(batch_duration, '0*[1-9][0-9]* *(ms|s|min|h)')
                THEN regexp_extract(batch_duration, '[0-9]+')::BIGINT
                     * CASE regexp_extract(batch_duration, '[a-z]+')
                            WHEN 'ms' THEN 1 WHEN 's' THEN 1000 WHEN 'min' THEN 60000 ELSE 3600000 END
           END AS interval_ms
    FROM mirror_jobs
),
batches AS (
    SELECT job_id, floor(epoch_us(arrived_at) / (1000 * interval_ms)) AS batch, count(*) AS n_records,
           coalesce(sum(nbytes), 0)::BIGINT AS n_bytes, count(DISTINCT (topic, src_partition)) AS n_partitions
    FROM timed JOIN listed USING (job_id) JOIN records USING (topic)
    GROUP BY ALL
)
SELECT job_id, interval_ms,
       CASE WHEN interval_ms > 0 THEN count(batch) END AS n_batches,
       CASE WHEN interval_ms > 0 THEN coalesce(max(n_records), 0) END AS peak_records,
       CASE WHEN interval_ms > 0 THEN coalesce(max(n_bytes), 0) END AS peak_bytes,
       CASE WHEN interval_ms > 0 THEN coalesce(max(n_partitions), 0) END AS peak_partitions
FROM timed LEFT JOIN batches USING (job_id)
GROUP BY job_id, interval_ms
