WITH creatives AS (
    SELECT campaign_id, creative_id, sum(is_impression) AS n, least(sum(is_click), n) AS k
    FROM ad_events WHERE creative_id <> '' GROUP BY campaign_id, creative_id HAVING n > 0
), compared AS (
    SELECT *, sum(n) OVER campaign - n AS m, sum(k) OVER campaign - k AS j, (k + j) / (n + m) AS p
    FROM creatives WINDOW campaign AS (PARTITION BY campaign_id)
)
SELECT campaign_id, creative_id, n::BIGINT AS impressions, k::BIGINT AS clicks, m::BIGINT AS rest_impressions,
       j::BIGINT AS rest_clicks,
       CASE WHEN m > 0 AND p > 0 AND p < 1 THEN (k / n - j / m) / sqrt(p * (1 - p) * (1 / n + 1 / m)) END AS z_score
FROM compared
