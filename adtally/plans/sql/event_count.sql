SELECT count(*) AS row_count FROM ad_events
