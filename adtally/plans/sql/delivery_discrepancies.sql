WITH judged AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM ad_events shown
        WHERE shown.is_impression = 1 AND shown.user_id = e.user_id AND shown.campaign_id = e.campaign_id
          AND shown.publisher_domain = e.publisher_domain
          AND epoch_us(shown.event_time) - epoch_us(e.event_time)
              BETWEEN -3600e6 * e.is_click AND 60e6 * e.is_win) AS alone
    FROM ${measured_facts} e WHERE user_id <> '' AND event_type IN ('win', 'click')
)
SELECT publisher_domain, sum(is_win)::BIGINT AS wins, count(*) FILTER (alone AND is_win = 1) AS unshown_wins,
       coalesce(sum(spend) FILTER (alone), 0)::DOUBLE AS unshown_spend_usd,
       sum(is_click)::BIGINT AS clicks, count(*) FILTER (alone AND is_click = 1) AS orphan_clicks
FROM judged GROUP BY ALL
