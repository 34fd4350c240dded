-- The verdict on each submitted job, and what the accepted ones mirror.
WITH records AS (
    SELECT DISTINCT topic, src_partition, src_offset, arrived_at, octet_length(record_value) AS nbytes
    FROM log_records
),
listed AS (
    SELECT DISTINCT job_id, topic
    FROM (SELECT job_id, unnest(string_split(topics, ',')) AS topic FROM mirror_jobs)
    WHERE topic <> ''
),
maps AS (
    SELECT settings_name, true AS known,
           max(setting_value) FILTER (setting = 'zookeeper') AS map_zookeeper,
           max(setting_value) FILTER (setting = 'group.id') AS map_group,
           max(setting_value) FILTER (setting = 'bootstrap.servers') AS map_brokers,
           max(setting_value) FILTER (setting = 'enable.auto.commit') AS auto_commit
    FROM consumer_settings
    GROUP BY settings_name
),
verdicts AS (
    SELECT job_id, coalesce(group_id, map_group) AS effective_group,
           CASE WHEN hub_conn IS NULL OR hub_name IS NULL OR coalesce(topics, '') = ''
                     OR NOT regexp_full_match(coalesce(batch_duration, ''), '0*[1-9][0-9]* *(ms|s|min|h)')
                     OR lower(compression) <> 'gzip' THEN 'bad_arguments'
                WHEN settings_name IS NOT NULL AND known IS NULL THEN 'unknown_settings'
                WHEN forced IS NOT TRUE AND coalesce(zookeeper, map_zookeeper) IS NULL THEN 'no_zookeeper'
                WHEN forced IS NOT TRUE AND effective_group IS NULL THEN 'no_group'
                WHEN forced IS NOT TRUE AND coalesce(broker_list, map_brokers) IS NULL THEN 'no_brokers'
                WHEN forced IS NOT TRUE AND lower(auto_commit) = 'true' THEN 'auto_commit'
                WHEN adapter_name NOT IN ('default', 'tagged') THEN 'unknown_adapter'
                ELSE 'ran' END AS status
    FROM mirror_jobs LEFT JOIN maps USING (settings_name)
)
SELECT job_id, status, effective_group, count(nbytes) FILTER (status = 'ran') AS n_events,
       coalesce(sum(nbytes) FILTER (status = 'ran'), 0)::BIGINT AS plain_bytes
FROM verdicts LEFT JOIN listed USING (job_id) LEFT JOIN records USING (topic)
GROUP BY ALL
