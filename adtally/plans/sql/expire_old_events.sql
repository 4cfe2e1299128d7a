SELECT event_date, count(*) FILTER (event_date < DATE '2026-03-15') AS rows_removed,
       count(*) FILTER (event_date >= DATE '2026-03-15') AS rows_kept,
       sum(COLUMNS('^(impressions|clicks|wins|conversions)$'))::BIGINT, sum(spend)::DOUBLE AS spend_usd
FROM ${measured_facts} GROUP BY ALL
