SELECT event_date, campaign_id, count(*) AS fact_rows, sum(revenue_usd::DECIMAL(18, 6))::DOUBLE AS fact_spend_usd,
       sum(is_impression)::BIGINT AS impressions, sum(is_click)::BIGINT AS clicks, sum(is_win)::BIGINT AS wins,
       sum(is_conversion)::BIGINT AS conversions, fact_spend_usd AS spend_usd
FROM ${land_events} GROUP BY event_date, campaign_id
