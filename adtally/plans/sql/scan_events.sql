SELECT * FROM ad_events WHERE campaign_id = 'camp_7' AND event_date BETWEEN DATE '2026-03-09' AND DATE '2026-03-15'
