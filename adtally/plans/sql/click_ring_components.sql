WITH RECURSIVE links AS (
    SELECT user_id, publisher_domain, count(*) AS clicks
    FROM ad_events WHERE is_click = 1 AND user_id <> '' AND publisher_domain <> '' GROUP BY ALL HAVING clicks >= 3
), reachable(user_id, origin) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT onward.user_id, origin FROM reachable JOIN links USING (user_id) JOIN links onward USING (publisher_domain)
), ring_links AS (
    SELECT * FROM links JOIN (SELECT user_id, min(origin) AS ring_id FROM reachable GROUP BY ALL) USING (user_id)
)
SELECT *
FROM (
    SELECT 'user' AS node_kind, user_id AS node_id, ring_id FROM ring_links
    UNION
    SELECT 'publisher', publisher_domain, ring_id FROM ring_links)
JOIN (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT publisher_domain) AS ring_publishers,
           sum(clicks)::BIGINT AS ring_clicks
    FROM ring_links GROUP BY ALL) USING (ring_id)
