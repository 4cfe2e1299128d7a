-- The fact row of the enclosing query's typed event e, and the reason against it, if any.
SELECT CASE WHEN e.event_type IS NULL OR e.event_type NOT IN
                 ('impression', 'click', 'win', 'conversion', 'video_start', 'video_complete') THEN 'unknown_event_type'
            WHEN coalesce(e.campaign_id, '') = '' THEN 'missing_campaign'
            WHEN e.time_text IS NOT NULL AND parsed_time IS NULL THEN 'bad_timestamp'
            WHEN NOT (isfinite(e.bid_price_cpm) AND isfinite(e.clearing_price_cpm) AND isfinite(e.conversion_value_usd))
                 OR (e.event_type = 'win' AND abs(e.clearing_price_cpm) >= 1e15) THEN 'bad_number' END AS reason,
       coalesce(e.event_id, '') AS event_id,
       e.event_type,
       if(e.time_text IS NULL, e.received_at, parsed_time) AS event_time,
       if(e.time_text IS NULL, timezone('UTC', e.received_at)::DATE, parsed_date) AS event_date,
       e.campaign_id,
       coalesce(e.line_item_id, '') AS line_item_id,
       coalesce(e.creative_id, '') AS creative_id,
       coalesce(e.advertiser_id, '') AS advertiser_id,
       coalesce(e.publisher_domain, '') AS publisher_domain,
       coalesce(e.placement_type, '') AS placement_type,
       coalesce(e.device_type, '') AS device_type,
       coalesce(e.geo_country, '') AS geo_country,
       coalesce(e.user_id, '') AS user_id,
       coalesce(e.bid_price_cpm, 0) AS bid_price_cpm,
       coalesce(e.clearing_price_cpm, 0) AS clearing_price_cpm,
       if(e.event_type = 'win', printf('%.6f', coalesce(e.clearing_price_cpm, 0) / 1000)::DOUBLE, 0) AS revenue_usd,
       coalesce(e.conversion_value_usd, 0) AS conversion_value_usd,
       (e.event_type = 'impression')::INT AS is_impression,
       (e.event_type = 'click')::INT AS is_click,
       (e.event_type = 'win')::INT AS is_win,
       (e.event_type = 'conversion')::INT AS is_conversion
FROM ${event_time_of_text}
