SELECT request_id, first_value(request_id) OVER same AS original_request_id, row_number() OVER same AS attempt,
       (epoch_us(received_at) - first_value(epoch_us(received_at)) OVER same) / 1e6 AS delay_seconds
FROM ingest_requests WHERE request_body IS NOT NULL
WINDOW same AS (PARTITION BY request_body ORDER BY received_at, request_id)
QUALIFY attempt > 1
