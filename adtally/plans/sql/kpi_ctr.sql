SELECT campaign_id, clicks, impressions, ctr FROM ${campaign_summary}
