SELECT * REPLACE (if(user_id IN (SELECT user_id FROM erasure_requests), '', user_id) AS user_id) FROM ad_events
