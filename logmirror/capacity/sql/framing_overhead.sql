-- What each whole packet weighed beyond its bodies, and the most common such weight per event.
WITH packets AS (
    SELECT group_id, send_id, max(n_events) AS n_events, max(n_bytes) AS n_bytes FROM send_attempts GROUP BY ALL
),
held AS (
    SELECT group_id, send_id, count(*) AS n_events, coalesce(sum(octet_length(body)), 0) AS body_bytes
    FROM hub_deliveries
    GROUP BY ALL
),
framed AS (
    SELECT group_id, n_events, n_bytes - body_bytes AS framing, ceil(framing / n_events)::BIGINT AS overhead,
           count(*) OVER (PARTITION BY group_id, overhead) AS n_alike
    FROM packets JOIN held USING (group_id, send_id, n_events)
)
SELECT group_id, count(*) AS n_sends, sum(n_events)::BIGINT AS n_events, sum(framing)::BIGINT AS framing_bytes,
       first(overhead ORDER BY n_alike DESC, overhead DESC) AS event_overhead, max(n_alike) AS n_agreeing
FROM framed
GROUP BY group_id
