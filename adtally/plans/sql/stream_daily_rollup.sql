SELECT * FROM ${campaign_daily}
