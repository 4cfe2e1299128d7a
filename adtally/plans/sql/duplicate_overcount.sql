SELECT event_date, campaign_id,
       sum(side * is_impression)::BIGINT AS impressions, sum(side * is_click)::BIGINT AS clicks,
       sum(side * is_win)::BIGINT AS wins, sum(side * is_conversion)::BIGINT AS conversions,
       sum((side * revenue_usd)::DECIMAL(18, 6))::DOUBLE AS spend_usd
FROM (SELECT *, 1 AS side FROM ad_events UNION ALL SELECT *, -1 FROM ${dedupe_events})
WHERE event_id IN (SELECT event_id FROM ad_events WHERE event_id <> '' GROUP BY ALL HAVING count(*) > 1)
GROUP BY ALL
HAVING min(side) = 1 OR [impressions, clicks, wins, conversions, spend_usd] <> [0, 0, 0, 0, 0]
