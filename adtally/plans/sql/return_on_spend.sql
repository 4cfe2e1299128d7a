SELECT *, if(spend_usd = 0, 0, value_usd / spend_usd) AS roas,
       if(conversions = 0, 0, value_usd / conversions) AS value_per_conversion
FROM (
    SELECT campaign_id, date_trunc('week', event_date)::DATE AS week_start, sum(conversions)::BIGINT AS conversions,
           sum(conversion_value_usd * is_conversion) AS value_usd, sum(spend)::DOUBLE AS spend_usd
    FROM ${measured_facts} GROUP BY ALL)
