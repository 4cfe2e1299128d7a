WITH objects AS (
    SELECT topic, timezone('UTC', appended_at)::DATE AS append_date, event,
           count(*) OVER (PARTITION BY topic, append_date) AS day_total
    FROM ${decoded_records} WHERE well_formed
)
SELECT topic, append_date, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string' WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       count(*) AS records, count(*) / any_value(day_total) AS record_share,
       field_name IN ('event_id', 'event_type', 'timestamp', 'campaign_id',
                      'line_item_id', 'creative_id', 'advertiser_id',
                      'publisher_domain', 'placement_type', 'device_type', 'geo_country', 'user_id', 'bid_price_cpm',
                      'clearing_price_cpm', 'conversion_value_usd') AS is_known
FROM objects, json_each(event) field
GROUP BY 1, 2, 3, 4
