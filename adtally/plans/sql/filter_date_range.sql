SELECT * FROM ad_events WHERE event_date BETWEEN DATE '2026-03-09' AND DATE '2026-03-15'
