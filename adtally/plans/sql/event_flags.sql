SELECT event_id, event_type, is_impression, is_click, is_win, is_conversion FROM ${flatten_events}
