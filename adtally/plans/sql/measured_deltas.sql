-- The rollup rows, with exact spend.
SELECT * EXCLUDE (spend_usd), spend_usd::DECIMAL(18, 6) AS spend FROM daily_deltas
