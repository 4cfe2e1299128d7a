SELECT campaign_id, sum(COLUMNS('^(impressions|clicks|wins|conversions)$'))::BIGINT, sum(spend)::DOUBLE AS spend_usd
FROM ${measured_deltas} GROUP BY ALL
