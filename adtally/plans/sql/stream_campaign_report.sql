SELECT campaign_id, k.*
FROM (
    SELECT campaign_id, sum(is_impression)::BIGINT AS impressions, sum(is_click)::BIGINT AS clicks,
           sum(is_win)::BIGINT AS wins, sum(is_conversion)::BIGINT AS conversions,
           sum(revenue_usd::DECIMAL(18, 6)) AS spend
    FROM ${land_events} GROUP BY ALL
) t, ${kpis_of_totals} k
