SELECT event_id, campaign_id, event_time, conversion_value_usd, if(eligible, touch_type, 'none') AS touch_type,
       if(eligible, publisher_domain, NULL) AS touch_publisher, if(eligible, creative_id, NULL) AS touch_creative,
       if(eligible, lag_seconds, NULL) AS lag_seconds
FROM (
    SELECT *, touch_type = 'click' OR lag_seconds <= 86400 AS eligible
    FROM ${conversion_touches}
    QUALIFY row_number() OVER (PARTITION BY conversion_no
                               ORDER BY touch_type, lag_seconds, publisher_domain, creative_id) = 1)
