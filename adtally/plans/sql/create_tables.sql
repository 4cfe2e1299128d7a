SELECT table_name, event_date, count(*) AS row_count, count(DISTINCT campaign_id) AS campaigns
FROM (
    SELECT 'ad_events' AS table_name, event_date, campaign_id FROM ad_events
    UNION ALL
    SELECT 'campaign_daily', event_date, campaign_id FROM daily_deltas)
GROUP BY ALL
