WITH flights AS (
    SELECT budget_id, event_date, sum(spend) AS spend,
           sum(sum(spend)) OVER (PARTITION BY budget_id ORDER BY event_date) >= budget_usd::DECIMAL(18, 6) AS reached
    FROM campaign_budgets JOIN ${measured_deltas} d USING (campaign_id)
    WHERE event_date BETWEEN start_date AND least(end_date, DATE '2026-03-03')
    GROUP BY budget_id, budget_usd, event_date
), judged AS (
    SELECT *, coalesce(spend, 0) AS spent, least(end_date, DATE '2026-03-03') - start_date + 1 AS elapsed,
           CASE WHEN start_date > end_date OR coalesce(budget_usd, 0) <= 0 THEN 'invalid'
                WHEN elapsed < 1 THEN 'upcoming' WHEN exhausted_on IS NOT NULL THEN 'exhausted'
                WHEN end_date <= DATE '2026-03-03' THEN 'ended' ELSE 'running' END AS status,
           (spent * 1000000)::HUGEINT AS millionths,
           (((budget_usd::DECIMAL(28, 6) * 1000000)::HUGEINT - millionths) * elapsed + millionths - 1)
               // nullif(millionths, 0) AS days_left
    FROM campaign_budgets LEFT JOIN (
        SELECT budget_id, sum(spend)::DECIMAL(28, 6) AS spend, min(event_date) FILTER (reached) AS exhausted_on
        FROM flights GROUP BY budget_id) f USING (budget_id)
)
SELECT budget_id, campaign_id, budget_usd, status, if(status = 'invalid', NULL, spent::DOUBLE) AS spend_to_date,
       if(status IN ('invalid', 'upcoming'), NULL, spent::DOUBLE * (end_date - start_date + 1) / elapsed) AS projected_spend,
       projected_spend / budget_usd AS pace,
       CASE WHEN status = 'exhausted' THEN exhausted_on
            WHEN status = 'running' AND spent > 0 AND days_left <= end_date - DATE '2026-03-03'
            THEN DATE '2026-03-03' + days_left::INT END AS runs_out_on
FROM judged
