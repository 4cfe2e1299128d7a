SELECT report_id, campaign_id, k.*
FROM (
    SELECT report_id, d.campaign_id,
           sum(COLUMNS('^(impressions|clicks|wins|conversions)$'))::BIGINT, sum(spend) AS spend
    FROM report_requests r
    JOIN ${measured_deltas} d
        ON coalesce(r.campaign_id, '') IN ('', d.campaign_id)
        AND event_date BETWEEN coalesce(date_from, event_date) AND coalesce(date_to, event_date)
    GROUP BY ALL
) t, ${kpis_of_totals} k
