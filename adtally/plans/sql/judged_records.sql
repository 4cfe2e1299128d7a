-- The records of the main topic, each with its fact row and the reason against it, if any.
SELECT e.partition_id, e.record_offset, e.payload,
       CASE WHEN NOT well_formed THEN 'malformed_json'
            ELSE coalesce(f.reason, CASE WHEN unusable_amounts > 0 THEN 'bad_number' END) END AS reason,
       f.* EXCLUDE (reason)
FROM (
    SELECT * REPLACE (CASE WHEN json_type(event, 'campaign_id') = 'VARCHAR' THEN campaign_id END AS campaign_id),
           appended_at AS received_at
    FROM ${decoded_records} WHERE topic = 'ad-events'
) e, ${fact_of_event} f
