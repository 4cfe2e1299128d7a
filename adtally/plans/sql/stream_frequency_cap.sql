SELECT user_id, campaign_id, event_date, count(*) AS impressions, count(*) - 3 AS excess,
       list_sort(list(event_time))[4] AS exceeded_at
FROM ad_events WHERE is_impression = 1 AND user_id <> '' GROUP BY ALL HAVING count(*) > 3
