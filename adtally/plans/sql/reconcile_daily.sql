WITH signed AS (
    SELECT event_date, campaign_id, impressions, clicks, wins, conversions, spend, 1 AS side FROM ${measured_facts}
    UNION ALL
    SELECT *, -1 FROM ${measured_deltas}
), differences AS (
    SELECT event_date, campaign_id, min(side) AS lowest, max(side) AS highest,
           sum(side * impressions)::BIGINT AS impressions_diff, sum(side * clicks)::BIGINT AS clicks_diff,
           sum(side * wins)::BIGINT AS wins_diff, sum(side * conversions)::BIGINT AS conversions_diff,
           sum(if(side = 1, spend, -spend))::DOUBLE AS spend_diff
    FROM signed
    WHERE event_date IN (SELECT event_date FROM ad_events INTERSECT SELECT event_date FROM daily_deltas)
    GROUP BY ALL
)
SELECT event_date, campaign_id,
       CASE WHEN lowest = 1 THEN 'facts_only' WHEN highest = -1 THEN 'rollup_only'
            WHEN (impressions_diff, clicks_diff, wins_diff, conversions_diff, spend_diff) = (0, 0, 0, 0, 0) THEN 'equal'
            ELSE 'differs' END AS status,
       COLUMNS('_diff$')
FROM differences
