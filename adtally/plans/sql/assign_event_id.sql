SELECT request_id, pos, 'evt_' || left(sha256(request_id || ':' || pos), 16) AS event_id
FROM ${checked_elements} WHERE request_accepted
