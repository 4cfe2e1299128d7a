SELECT event_date, campaign_id,
       sum(COLUMNS('^(impressions|clicks|wins|conversions)$'))::BIGINT, sum(spend)::DOUBLE AS spend_usd
FROM ${measured_facts} GROUP BY ALL
