SELECT campaign_id, spend_usd, clicks, cpc_usd FROM ${campaign_summary}
