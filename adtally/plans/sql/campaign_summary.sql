SELECT campaign_id, k.*, row_number() OVER (ORDER BY campaign_id) AS sort_position
FROM (
    SELECT campaign_id, sum(COLUMNS('^(impressions|clicks|wins|conversions)$'))::BIGINT, sum(spend) AS spend
    FROM ${measured_facts} GROUP BY ALL
) t, ${kpis_of_totals} k
