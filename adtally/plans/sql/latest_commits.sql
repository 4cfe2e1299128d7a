-- Each group's position in each partition.
SELECT consumer_group, topic, partition_id, next_offset
FROM consumer_commits
QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, partition_id
                           ORDER BY committed_at DESC, next_offset DESC) = 1
