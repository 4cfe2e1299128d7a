SELECT *, if(starts = 0, 0, completes / starts) AS completion_rate,
       if(completes = 0, 0, spend_usd / completes) AS cost_per_complete
FROM (
    SELECT campaign_id, creative_id, sum(impressions)::BIGINT AS impressions,
           count(*) FILTER (event_type = 'video_start') AS starts,
           count(*) FILTER (event_type = 'video_complete') AS completes, sum(spend)::DOUBLE AS spend_usd
    FROM ${measured_facts} GROUP BY ALL)
WHERE starts + completes > 0
