WITH incoming AS ${stream_dedupe_events}
SELECT * FROM ad_events WHERE event_id = '' OR event_id NOT IN (SELECT event_id FROM incoming)
UNION ALL
SELECT * FROM incoming
