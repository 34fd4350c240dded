-- The micro-batches whose sends took longer than the group's batch duration.
WITH durations AS (
    SELECT coalesce(group_id, setting_value) AS group_id,
           regexp_extract(batch_duration, '^([0-9]+) *(ms|s|min|h)$', ['amount', 'unit']) AS part
    FROM mirror_jobs LEFT JOIN (SELECT * FROM consumer_settings WHERE setting = 'group.id') USING (settings_name)
    WHERE regexp_full_match(batch_duration, '0*[1-9][0-9]* *(ms|s|min|h)')
),
intervals AS (
    SELECT group_id,
           min(part.amount::BIGINT * CASE part.unit WHEN 'ms' THEN 1 WHEN 's' THEN 1000 WHEN 'min' THEN 60000
                                                    ELSE 3600000 END) AS interval_ms
    FROM durations
    GROUP BY group_id
),
attempts AS (
    SELECT *, epoch_us(started_at) + 1000 * greatest(duration_ms, 0) AS ended_us FROM send_attempts
)
SELECT group_id, batch_id, min(started_at) AS first_sent_at, interval_ms,
       (max(ended_us) - epoch_us(min(started_at))) // 1000 AS elapsed_ms, max(attempt_no) AS max_attempt_no,
       first(topic ORDER BY ended_us DESC, topic DESC, src_partition DESC) AS last_topic,
       first(src_partition ORDER BY ended_us DESC, topic DESC, src_partition DESC) AS last_partition
FROM attempts JOIN intervals USING (group_id)
GROUP BY group_id, batch_id, interval_ms
HAVING elapsed_ms > interval_ms
