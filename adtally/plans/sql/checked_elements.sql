-- Every element of a request, with the reason against it and the verdict on its request.
WITH elements AS (
    SELECT request_id, received_at, unnest(range(json_array_length(doc)::BIGINT))::INT AS pos,
           unnest(json_extract(doc, '$[*]')) AS event
    FROM ${request_arrays}
), timed AS (
    SELECT *, coalesce(json_type(event, 'timestamp'), 'NULL') AS time_type,
           CASE WHEN time_type = 'VARCHAR' THEN event ->> 'timestamp' END AS time_text,
           CASE WHEN time_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(event ->> 'timestamp' AS DECIMAL(28, 9)) END AS epoch,
           floor(epoch * if(abs(epoch) > 2e10, 1000, 1000000)) AS epoch_micros
    FROM elements
), checked AS (
    SELECT request_id, pos, event ->> 'event_type' AS event_type, event ->> 'campaign_id' AS campaign_id,
           clearing_price_cpm, received_at,
           CASE WHEN time_type = 'NULL' THEN received_at
                WHEN epoch_micros BETWEEN -62135596800000000 AND 253402300799999999
                THEN make_timestamptz(epoch_micros::BIGINT) ELSE parsed_time END AS event_time,
           CASE WHEN json_type(event) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN event_type IS NULL OR event_type NOT IN
                     ('impression', 'click', 'win', 'conversion', 'video_start', 'video_complete')
                THEN 'unknown_event_type'
                WHEN json_type(event, 'campaign_id') IS DISTINCT FROM 'VARCHAR' THEN 'missing_campaign'
                WHEN event_time IS NULL THEN 'bad_timestamp'
                WHEN unusable_amounts + blank_amounts > 0 THEN 'bad_number'
                WHEN len(list_filter(
                    json_type(event, ['line_item_id', 'creative_id', 'advertiser_id', 'publisher_domain',
                                      'placement_type', 'device_type', 'geo_country', 'user_id']),
                    lambda kind: kind <> 'VARCHAR')) > 0 THEN 'bad_text' END AS reason
    FROM timed, ${event_time_of_text}, ${amounts_of_event}
)
SELECT *, count(reason) OVER (PARTITION BY request_id) = 0 AS request_accepted FROM checked
