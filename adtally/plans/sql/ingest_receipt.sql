SELECT *, if(accepted, submitted, 0) AS produced, CASE WHEN accepted THEN 'ad-events' END AS topic
FROM (
    SELECT request_id,
           request_id NOT IN (SELECT request_id FROM ${validate_request} WHERE reason IS NOT NULL) AS accepted,
           json_array_length(doc)::BIGINT AS submitted
    FROM ${request_arrays})
