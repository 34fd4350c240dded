-- The commits that precede the first arrival of an offset below them.
WITH firsts AS (
    SELECT group_id, topic, src_partition, src_offset, min(enqueued_at) AS enqueued_at
    FROM hub_deliveries
    GROUP BY ALL
),
covered AS (
    SELECT commit_id, group_id, topic, src_partition, next_offset, committed_at, max(enqueued_at) AS written_at
    FROM offset_commits JOIN firsts USING (group_id, topic, src_partition)
    WHERE src_offset < next_offset
    GROUP BY ALL
)
SELECT *, (epoch_us(written_at) - epoch_us(committed_at)) // 1000 AS early_ms
FROM covered
WHERE written_at > committed_at
