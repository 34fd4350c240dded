-- Each group's throttled attempts, split at pauses of over five minutes.
WITH marked AS (
    SELECT *,
           started_at > lag(started_at) OVER (PARTITION BY group_id ORDER BY started_at) + INTERVAL 5 MINUTES AS opens
    FROM (SELECT DISTINCT * FROM send_attempts WHERE outcome = 'busy')
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY group_id ORDER BY started_at) AS episode FROM marked
)
SELECT group_id, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS n_attempts,
       count(DISTINCT send_id) AS n_sends, sum(n_bytes)::BIGINT AS refused_bytes, max(attempt_no) AS max_attempt_no
FROM numbered
GROUP BY group_id, episode
