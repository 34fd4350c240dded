-- The latest commit of each group and partition, unless it is a deletion.
SELECT group_id, topic, src_partition, next_offset, commit_id, committed_at
FROM offset_commits
QUALIFY row_number() OVER (PARTITION BY group_id, topic, src_partition ORDER BY committed_at DESC, commit_id DESC) = 1
    AND next_offset IS NOT NULL
