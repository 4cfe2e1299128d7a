SELECT campaign_id, wins, impressions, win_rate FROM ${campaign_summary}
