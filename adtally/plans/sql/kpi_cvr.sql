SELECT campaign_id, conversions, clicks, cvr FROM ${campaign_summary}
