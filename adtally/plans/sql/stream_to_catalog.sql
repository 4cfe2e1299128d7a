SELECT table_name, event_date, campaign_id, if(table_name = 'ad_events', count(*), 1) AS row_count,
       sum(is_impression)::BIGINT AS impressions, sum(is_click)::BIGINT AS clicks, sum(is_win)::BIGINT AS wins,
       sum(is_conversion)::BIGINT AS conversions, sum(revenue_usd::DECIMAL(18, 6))::DOUBLE AS spend_usd
FROM ${land_events}, (VALUES ('ad_events'), ('campaign_daily')) tables(table_name)
GROUP BY table_name, event_date, campaign_id
