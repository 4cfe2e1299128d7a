SELECT partition_id, start_offset, count(*) FILTER (unread) AS records_read,
       count(*) FILTER (unread AND reason IS NULL) AS rows_written,
       coalesce(max(record_offset + 1) FILTER (unread), start_offset) AS next_offset
FROM (
    SELECT r.*, c.next_offset AS start_offset, coalesce(record_offset >= c.next_offset, true) AS unread
    FROM ${judged_records} r
    LEFT JOIN ${latest_commits} c
        ON c.partition_id = r.partition_id AND c.topic = 'ad-events' AND c.consumer_group = 'fact-writer')
GROUP BY partition_id, start_offset
