SELECT *, if(reach = 0, 0, (impressions - anonymous_impressions) / reach) AS mean_frequency
FROM (
    SELECT campaign_id, sum(n)::BIGINT AS impressions,
           coalesce(sum(n) FILTER (user_id = ''), 0)::BIGINT AS anonymous_impressions,
           count(*) FILTER (user_id <> '') AS reach, count(*) FILTER (user_id <> '' AND n >= 3) AS reach_3plus,
           coalesce(max(n) FILTER (user_id <> ''), 0) AS max_frequency
    FROM (SELECT campaign_id, user_id, count(*) AS n FROM ad_events WHERE is_impression = 1 GROUP BY ALL)
    GROUP BY ALL)
