SELECT event_id, event_type, clearing_price_cpm, revenue_usd FROM ${flatten_events}
