-- All deliveries per hub and minute, against 1,000 events or 1 MiB a second.
SELECT hub_name, date_trunc('minute', enqueued_at) AS minute_start, count(*) AS n_events,
       coalesce(sum(octet_length(body)), 0)::BIGINT AS n_bytes,
       greatest(n_events / 1000, n_bytes / 1048576) / 60 AS units
FROM hub_deliveries
GROUP BY hub_name, minute_start
