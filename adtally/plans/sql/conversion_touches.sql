-- Every conversion, numbered, with each impression or click of the week before it, or with nulls.
SELECT c.conversion_no, c.event_id, c.campaign_id, c.event_time, c.conversion_value_usd,
       t.event_type AS touch_type, t.publisher_domain, t.creative_id,
       (epoch_us(c.event_time) - epoch_us(t.event_time)) / 1e6 AS lag_seconds
FROM (SELECT *, row_number() OVER () AS conversion_no FROM ad_events WHERE is_conversion = 1) c
LEFT JOIN (SELECT * FROM ad_events WHERE event_type IN ('impression', 'click') AND user_id <> '') t
    ON t.campaign_id = c.campaign_id AND t.user_id = c.user_id
    AND t.event_time BETWEEN c.event_time - INTERVAL 168 HOUR AND c.event_time
