SELECT event_date, campaign_id,
       sum(COLUMNS('^(impressions|clicks|wins|conversions)$'))::BIGINT, sum(spend)::DOUBLE AS spend_usd,
       CASE WHEN NOT bool_or(loaded) THEN 'untouched' WHEN bool_and(loaded) THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM (
    SELECT *, false AS loaded FROM ${measured_deltas}
    UNION ALL
    SELECT event_date, campaign_id, is_impression, is_click, is_win, is_conversion, revenue_usd::DECIMAL(18, 6), true
    FROM ${flatten_events})
GROUP BY ALL
