SELECT campaign_id, make_timestamptz(opens) AS window_start, make_timestamptz(opens + 3600000000) AS window_end,
       sum(COLUMNS('^(impressions|clicks|wins|conversions)$'))::BIGINT, sum(spend)::DOUBLE AS spend_usd
FROM (
    SELECT *, epoch_us(time_bucket(INTERVAL 15 MINUTE, timezone('UTC', event_time)))
              - unnest(range(4)) * 900000000 AS opens
    FROM ${measured_facts})
GROUP BY ALL
