-- Every topic record with its payload's fields.
SELECT r.*, event IS NOT NULL AS well_formed,
       event ->> 'event_id' AS event_id, event ->> 'event_type' AS event_type,
       CASE WHEN json_type(event, 'timestamp') = 'VARCHAR' THEN event ->> 'timestamp' END AS time_text,
       event ->> 'campaign_id' AS campaign_id, event ->> 'line_item_id' AS line_item_id,
       event ->> 'creative_id' AS creative_id, event ->> 'advertiser_id' AS advertiser_id,
       bid_price_cpm, clearing_price_cpm,
       event ->> 'publisher_domain' AS publisher_domain, event ->> 'placement_type' AS placement_type,
       event ->> 'device_type' AS device_type, event ->> 'geo_country' AS geo_country, event ->> 'user_id' AS user_id,
       conversion_value_usd, unusable_amounts
FROM (
    SELECT topic, partition_id, record_offset, appended_at, payload,
           CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS event
    FROM (SELECT *, payload AS json_text FROM topic_records), ${strict_json_of_text}
) r, ${amounts_of_event}
