SELECT * FROM daily_deltas WHERE event_date BETWEEN DATE '2026-01-01' AND DATE '2026-02-15'
