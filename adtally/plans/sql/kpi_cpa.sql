SELECT campaign_id, spend_usd, conversions, cpa_usd FROM ${campaign_summary}
