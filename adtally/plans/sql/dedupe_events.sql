SELECT * FROM ad_events version
QUALIFY event_id = '' OR row_number() OVER (PARTITION BY event_id ORDER BY event_time DESC, version DESC) = 1
