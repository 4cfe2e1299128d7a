-- The facts of the valid typed events, with their time of arrival.
SELECT f.* EXCLUDE (reason), e.received_at FROM decoded_events e, ${fact_of_event} f WHERE f.reason IS NULL
