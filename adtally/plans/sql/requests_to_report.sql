SELECT campaign_id, k.*
FROM (
    SELECT campaign_id, count(*) FILTER (event_type = 'impression') AS impressions,
           count(*) FILTER (event_type = 'click') AS clicks, count(*) FILTER (event_type = 'win') AS wins,
           count(*) FILTER (event_type = 'conversion') AS conversions,
           sum(printf('%.6f', if(event_type = 'win', coalesce(clearing_price_cpm, 0), 0) / 1000)::DECIMAL(18, 6))
               AS spend
    FROM ${checked_elements}
    WHERE request_accepted AND campaign_id <> ''
      AND (event_type <> 'win' OR abs(coalesce(clearing_price_cpm, 0)) < 1e15)
    GROUP BY ALL
) t, ${kpis_of_totals} k
