-- Every request, with its body as doc if that is a strict JSON array.
SELECT request_id, received_at, CASE WHEN json_type(doc) = 'ARRAY' THEN doc END AS doc
FROM (SELECT *, request_body AS json_text FROM ingest_requests), ${strict_json_of_text}
