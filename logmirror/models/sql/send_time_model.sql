-- Each worker's least-squares line of duration on size, and its residuals.
WITH timed AS (
    SELECT DISTINCT send_id, attempt_no, worker, duration_ms, n_bytes / 1024 AS kib
    FROM send_attempts
    WHERE outcome = 'ok' AND worker IS NOT NULL AND duration_ms IS NOT NULL
),
lines AS (
    SELECT worker, regr_intercept(duration_ms, kib) AS base_ms, regr_slope(duration_ms, kib) AS ms_per_kib
    FROM timed
    GROUP BY worker
    HAVING count(DISTINCT kib) > 1
)
SELECT worker, count(*) AS n_attempts, base_ms, ms_per_kib,
       sqrt(avg(pow(duration_ms - base_ms - ms_per_kib * kib, 2))) AS rmse_ms
FROM timed LEFT JOIN lines USING (worker)
GROUP BY worker, base_ms, ms_per_kib
