SELECT campaign_id, publisher_domain, count(DISTINCT conversion_no) AS assisted_conversions,
       sum(1 / touches) AS credited_conversions, sum(conversion_value_usd / touches) AS credited_value_usd
FROM (SELECT *, count(*) OVER (PARTITION BY conversion_no) AS touches
      FROM ${conversion_touches} WHERE touch_type IS NOT NULL)
GROUP BY ALL
