-- Each hub's busiest second and sliding minute per hour.
WITH seconds AS (
    SELECT hub_name, floor(epoch_us(enqueued_at) / 1000000)::BIGINT AS tick, count(*) AS events,
           coalesce(sum(octet_length(body)), 0) AS bytes
    FROM hub_deliveries
    GROUP BY ALL
),
minutes AS (
    SELECT *, sum(bytes) OVER (
        PARTITION BY hub_name ORDER BY tick RANGE BETWEEN 59 PRECEDING AND CURRENT ROW) AS minute_bytes
    FROM seconds
)
SELECT hub_name, to_timestamp(3600 * floor(tick / 3600)) AS hour_start, sum(events)::BIGINT AS n_events,
       sum(bytes)::BIGINT AS n_bytes, max(events) AS peak_second_events, max(bytes)::BIGINT AS peak_second_bytes,
       max(minute_bytes)::BIGINT AS peak_minute_bytes
FROM minutes
GROUP BY ALL
