-- Each campaign's totals on every day from its first to its last.
SELECT campaign_id, event_date, sum(coalesce(COLUMNS('^(impressions|clicks|conversions|spend)$'), 0))
FROM (
    SELECT campaign_id, unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM daily_deltas GROUP BY campaign_id)
LEFT JOIN ${measured_deltas} USING (campaign_id, event_date)
GROUP BY ALL
