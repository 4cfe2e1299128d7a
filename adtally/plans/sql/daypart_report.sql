SELECT campaign_id, utc_weekday, utc_hour, k.*
FROM (
    SELECT campaign_id, isodow(timezone('UTC', event_time))::INT AS utc_weekday,
           hour(timezone('UTC', event_time))::INT AS utc_hour,
           sum(COLUMNS('^(impressions|clicks|wins|conversions)$'))::BIGINT, sum(spend) AS spend
    FROM ${measured_facts} GROUP BY ALL
) t, ${kpis_of_totals} k
