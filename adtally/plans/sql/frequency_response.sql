SELECT campaign_id, frequency, count(*) AS user_count, count(*) FILTER (clicks > 0) AS clickers,
       count(*) FILTER (conversions > 0) AS converters,
       clickers / user_count AS click_share, converters / user_count AS convert_share
FROM (
    SELECT campaign_id, user_id, sum(is_impression)::BIGINT AS frequency, sum(is_click) AS clicks,
           sum(is_conversion) AS conversions
    FROM ad_events WHERE user_id <> '' GROUP BY ALL)
GROUP BY campaign_id, frequency
