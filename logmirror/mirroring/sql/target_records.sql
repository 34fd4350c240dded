-- Each job's records with the address of its hub.
WITH listed AS (
    SELECT DISTINCT job_id, topic
    FROM (SELECT job_id, unnest(string_split(topics, ',')) AS topic FROM mirror_jobs)
    WHERE topic <> ''
)
SELECT DISTINCT job_id, topic, src_partition, src_offset, hub_conn || ';EntityPath=' || hub_name AS target,
       NULL::VARCHAR AS partition_key, md5(record_value) AS body_md5
FROM mirror_jobs JOIN listed USING (job_id) JOIN log_records USING (topic)
WHERE hub_conn IS NOT NULL AND hub_name IS NOT NULL AND record_value IS NOT NULL
