WITH viewed AS (
    SELECT campaign_id, user_id, min(event_time) AS viewed_at
    FROM ad_events WHERE is_impression = 1 AND user_id <> '' GROUP BY ALL
), clicked AS (
    SELECT viewed.*, min(event_time) FILTER (is_click = 1 AND event_time >= viewed_at) AS clicked_at
    FROM viewed JOIN ad_events USING (campaign_id, user_id) GROUP BY ALL
), converted AS (
    SELECT clicked.*, min(event_time) FILTER (is_conversion = 1 AND event_time >= clicked_at) AS converted_at
    FROM clicked JOIN ad_events USING (campaign_id, user_id) GROUP BY ALL
)
SELECT campaign_id, count(*) AS viewers, count(clicked_at) AS clickers, count(converted_at) AS converters,
       avg((epoch_us(converted_at) - epoch_us(viewed_at)) / 1e6) AS mean_seconds_to_convert
FROM converted GROUP BY ALL
