WITH gaps AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY user_id ORDER BY event_time) AS gap
    FROM ${measured_facts} WHERE user_id <> ''
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800e6) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no FROM gaps
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_rows,
       count(DISTINCT campaign_id) AS campaigns, sum(COLUMNS('^(impressions|clicks|wins|conversions)$'))::BIGINT,
       sum(spend)::DOUBLE AS spend_usd
FROM numbered GROUP BY user_id, session_no
