-- The facts, with their flags and exact revenue under the names of the rollup's measures.
SELECT *, is_impression AS impressions, is_click AS clicks, is_win AS wins, is_conversion AS conversions,
       revenue_usd::DECIMAL(18, 6) AS spend
FROM ad_events
