SELECT user_id, max(burst) AS max_burst, min(event_time) FILTER (burst >= 5) AS first_burst_at, count(*) AS clicks,
       count(DISTINCT nullif(publisher_domain, '')) AS publishers
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE 60000000 PRECEDING) AS burst
    FROM ad_events WHERE is_click = 1 AND user_id <> '')
GROUP BY ALL HAVING max_burst >= 5
