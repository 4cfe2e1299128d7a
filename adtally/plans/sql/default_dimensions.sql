SELECT event_id, line_item_id, creative_id, advertiser_id,
       publisher_domain, placement_type, device_type, geo_country, user_id
FROM ${flatten_events}
