SELECT event_date, event_type, count(*) AS fact_rows, count(DISTINCT campaign_id) AS campaigns,
       sum(revenue_usd::DECIMAL(18, 6))::DOUBLE AS spend_usd
FROM ${land_events} GROUP BY ALL
