-- The holes between neighbouring offsets.
SELECT topic, src_partition,
       lag(src_offset) OVER (PARTITION BY topic, src_partition ORDER BY src_offset) + 1 AS gap_from,
       src_offset AS gap_until, src_offset - gap_from AS n_offsets, arrived_at AS resumed_at
FROM (SELECT DISTINCT topic, src_partition, src_offset, arrived_at FROM log_records)
QUALIFY n_offsets > 0
