SELECT request_id, pos, reason, request_accepted FROM ${checked_elements}
UNION ALL
SELECT request_id, -1, 'malformed_json', false FROM ${request_arrays} WHERE doc IS NULL
