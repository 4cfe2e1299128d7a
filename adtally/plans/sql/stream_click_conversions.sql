SELECT campaign_id, user_id, c.event_id AS click_id, c.event_time AS click_time, c.publisher_domain,
       v.event_id AS conversion_id, v.event_time AS conversion_time, v.conversion_value_usd
FROM ad_events c JOIN ad_events v USING (campaign_id, user_id)
WHERE c.is_click = 1 AND v.is_conversion = 1 AND user_id <> ''
  AND v.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOUR
