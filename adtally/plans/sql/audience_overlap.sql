WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY advertiser_id, campaign_id) AS reach
    FROM (SELECT DISTINCT advertiser_id, campaign_id, user_id FROM ad_events
          WHERE is_impression = 1 AND user_id <> '' AND advertiser_id <> '')
)
SELECT advertiser_id, a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, a.reach AS reach_a, b.reach AS reach_b,
       count(*) AS shared_users, count(*) / (a.reach + b.reach - count(*)) AS jaccard
FROM members a JOIN members b USING (advertiser_id, user_id)
WHERE a.campaign_id < b.campaign_id
GROUP BY 1, 2, 3, 4, 5
