-- Sends by how their last attempt ended.
WITH sends AS (
    SELECT *, row_number() OVER in_order AS attempts, first_value(started_at) OVER in_order AS first_at
    FROM (SELECT DISTINCT * FROM send_attempts)
    WINDOW in_order AS (PARTITION BY send_id ORDER BY attempt_no)
    QUALIFY lead(attempt_no) OVER in_order IS NULL
)
SELECT group_id,
       CASE WHEN outcome IN ('ok', 'too_large') THEN outcome
            WHEN outcome IS NULL THEN 'unknown'
            WHEN attempt_no >= 30 THEN 'exhausted'
            ELSE 'abandoned' END AS result,
       count(*) AS n_sends, sum(attempts)::BIGINT AS n_attempts, count(*) FILTER (attempts > 1) AS n_retried,
       sum(n_bytes)::BIGINT AS n_bytes,
       sum(floor((epoch_us(started_at) - epoch_us(first_at)) / 1000)::BIGINT)::BIGINT AS retry_ms
FROM sends
GROUP BY ALL
