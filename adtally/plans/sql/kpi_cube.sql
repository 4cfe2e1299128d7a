SELECT campaign_id, placement_type, device_type, geo_country, k.*
FROM (
    SELECT campaign_id, placement_type, device_type, geo_country,
           sum(COLUMNS('^(impressions|clicks|wins|conversions)$'))::BIGINT, sum(spend) AS spend
    FROM ${measured_facts} GROUP BY campaign_id, CUBE (placement_type, device_type, geo_country)
) t, ${kpis_of_totals} k
