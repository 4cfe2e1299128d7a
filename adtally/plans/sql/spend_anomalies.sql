WITH days AS ${gapless_days}
SELECT *, (spend_usd - baseline_mean) / baseline_sd AS z_score
FROM (
    SELECT judged.campaign_id, judged.event_date, judged.spend::DOUBLE AS spend_usd,
           avg(earlier.spend) AS baseline_mean, stddev_samp(earlier.spend) AS baseline_sd
    FROM days judged
    JOIN days earlier ON earlier.campaign_id = judged.campaign_id
        AND judged.event_date - earlier.event_date BETWEEN 1 AND 28
    GROUP BY ALL HAVING count(*) = 28 AND min(earlier.spend) < max(earlier.spend))
WHERE abs(z_score) > 3
