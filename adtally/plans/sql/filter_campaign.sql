SELECT * FROM ad_events WHERE campaign_id = 'camp_7'
