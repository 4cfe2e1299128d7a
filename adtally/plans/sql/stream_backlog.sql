SELECT consumer_group, topic, partition_id, next_offset,
       count(*) FILTER (coalesce(record_offset >= next_offset, true)) AS backlog,
       min(appended_at) FILTER (coalesce(record_offset >= next_offset, true)) AS oldest_waiting_at
FROM (SELECT DISTINCT consumer_group, topic FROM consumer_commits)
JOIN topic_records USING (topic)
LEFT JOIN ${latest_commits} USING (consumer_group, topic, partition_id)
GROUP BY ALL
