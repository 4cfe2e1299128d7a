SELECT event_id, bid_price_cpm, clearing_price_cpm, conversion_value_usd FROM ${flatten_events}
