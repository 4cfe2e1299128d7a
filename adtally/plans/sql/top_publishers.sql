WITH cells AS (
    SELECT campaign_id, publisher_domain, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
           sum(spend)::DOUBLE AS spend_usd, (sum(sum(spend)) OVER (PARTITION BY campaign_id))::DOUBLE AS whole
    FROM ${measured_facts} GROUP BY campaign_id, publisher_domain
)
SELECT campaign_id,
       (row_number() OVER (PARTITION BY campaign_id ORDER BY spend_usd DESC, publisher_domain))::INT AS spend_rank,
       publisher_domain, impressions, clicks, spend_usd, if(whole = 0, 0, spend_usd / whole) AS spend_share
FROM cells WHERE publisher_domain <> '' QUALIFY spend_rank <= 10
