SELECT event_id, time_text,
       CASE WHEN time_text IS NULL THEN 'defaulted' WHEN parsed_time IS NULL THEN 'bad_timestamp'
            ELSE 'parsed' END AS status,
       if(time_text IS NULL, received_at, parsed_time) AS event_time,
       if(time_text IS NULL, timezone('UTC', received_at)::DATE, parsed_date) AS event_date
FROM decoded_events, ${event_time_of_text}
