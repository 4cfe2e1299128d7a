SELECT request_id, pos, received_at, event_time FROM ${checked_elements} WHERE request_accepted
