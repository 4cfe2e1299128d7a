SELECT f.event_id, e.time_text, f.event_date, timezone('UTC', f.event_time)::DATE AS utc_date
FROM decoded_events e, ${fact_of_event} f WHERE f.reason IS NULL
