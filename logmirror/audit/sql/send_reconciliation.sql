-- Each send's acknowledged and doubtful events against those that the hub holds.
WITH logged AS (
    SELECT group_id, send_id, coalesce(sum(n_events) FILTER (outcome = 'ok'), 0) AS acknowledged,
           coalesce(sum(n_events) FILTER (outcome IS NULL OR outcome = 'timeout'), 0) AS in_doubt
    FROM (SELECT DISTINCT * FROM send_attempts)
    GROUP BY ALL
),
held AS (SELECT group_id, send_id, count(*) AS accepted FROM hub_deliveries GROUP BY ALL)
SELECT group_id,
       CASE WHEN acknowledged IS NULL THEN 'unlogged'
            WHEN coalesce(accepted, 0) < acknowledged THEN 'short'
            WHEN accepted IS NULL THEN 'never_arrived'
            WHEN accepted = acknowledged THEN 'as_acknowledged'
            WHEN accepted <= acknowledged + in_doubt THEN 'arrived_in_doubt'
            ELSE 'surplus' END AS verdict,
       count(*) AS n_sends, coalesce(sum(acknowledged), 0)::BIGINT AS n_acknowledged,
       coalesce(sum(in_doubt), 0)::BIGINT AS n_in_doubt, coalesce(sum(accepted), 0)::BIGINT AS n_accepted
FROM logged FULL JOIN held USING (group_id, send_id)
GROUP BY ALL
