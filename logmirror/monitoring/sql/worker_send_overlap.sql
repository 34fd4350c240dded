-- The attempts active between one start or end and the next, per worker and day.
WITH attempts AS (
    SELECT DISTINCT send_id, attempt_no, worker, (started_at AT TIME ZONE 'UTC')::DATE AS started_day,
           floor(epoch_us(started_at) / 1000)::BIGINT AS start_ms, duration_ms
    FROM send_attempts
    WHERE worker IS NOT NULL AND duration_ms > 0
),
edges AS (
    SELECT worker, started_day, start_ms AS ms, 1 AS step FROM attempts
    UNION ALL
    SELECT worker, started_day, start_ms + duration_ms, -1 FROM attempts
),
stretches AS (
    SELECT *, sum(step) OVER in_time AS active, lead(ms) OVER in_time - ms AS length
    FROM edges
    WINDOW in_time AS (PARTITION BY worker, started_day ORDER BY ms)
)
SELECT worker, started_day, count(*) // 2 AS n_attempts, max(active)::BIGINT AS peak_active,
       sum(length) FILTER (active >= 1)::BIGINT AS busy_ms,
       coalesce(sum(length) FILTER (active >= 2), 0)::BIGINT AS shared_ms
FROM stretches
GROUP BY ALL
