SELECT campaign_id, count(*) AS events, coalesce(length(campaign_id), 0) > 0 AS passes
FROM decoded_events GROUP BY campaign_id
