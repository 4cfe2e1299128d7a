SELECT *, true AS rebuilt FROM ${campaign_daily} WHERE event_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
UNION ALL
SELECT *, false FROM ${compact_daily} WHERE event_date NOT BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
