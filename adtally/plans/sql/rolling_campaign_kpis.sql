SELECT campaign_id, event_date, spend::DOUBLE AS spend_usd, (sum(spend) OVER days)::DOUBLE AS spend_to_date,
       (sum(impressions) OVER week)::BIGINT AS impressions_7d, (sum(clicks) OVER week)::BIGINT AS clicks_7d,
       (sum(spend) OVER week)::DOUBLE AS spend_7d,
       if(impressions_7d = 0, 0, clicks_7d / impressions_7d) AS ctr_7d,
       if(sum(conversions) OVER week = 0, 0, spend_7d / sum(conversions) OVER week) AS cpa_7d,
       (2 * sum(spend) OVER week - sum(spend) OVER (days ROWS 13 PRECEDING))::DOUBLE AS spend_change_7d
FROM ${gapless_days}
WINDOW days AS (PARTITION BY campaign_id ORDER BY event_date),
       week AS (PARTITION BY campaign_id ORDER BY event_date ROWS 6 PRECEDING)
