SELECT campaign_id, t.impressions, t.clicks, t.spend::DOUBLE AS spend,
       if(t.impressions > 0, ctr, NULL) AS ctr, if(t.clicks > 0, cvr, NULL) AS cvr,
       if(t.clicks > 0, cpc_usd, NULL) AS cpc, if(t.conversions > 0, cpa_usd, NULL) AS cpa
FROM (
    SELECT campaign_id, sum(COLUMNS('^(impressions|clicks|wins|conversions)$'))::BIGINT, sum(spend) AS spend
    FROM ${measured_deltas} WHERE event_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-28' GROUP BY ALL
) t, ${kpis_of_totals} k
