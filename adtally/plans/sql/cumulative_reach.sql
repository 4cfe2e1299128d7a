WITH seen AS (SELECT DISTINCT campaign_id, event_date, user_id FROM ad_events WHERE is_impression = 1 AND user_id <> '')
SELECT campaign_id, days.event_date,
       count(*) FILTER (seen.event_date = days.event_date) AS daily_reach,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (seen.event_date < days.event_date) AS new_users,
       count(DISTINCT user_id) AS reach_to_date
FROM (SELECT DISTINCT campaign_id, event_date FROM seen) days JOIN seen USING (campaign_id)
WHERE seen.event_date <= days.event_date
GROUP BY ALL
