SELECT campaign_id, sort_position FROM ${campaign_summary}
