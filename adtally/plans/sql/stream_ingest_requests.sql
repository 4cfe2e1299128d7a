SELECT campaign_id AS record_key, count(*) AS records, count(*) AS distinct_ids,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM ${checked_elements} WHERE request_accepted GROUP BY ALL
