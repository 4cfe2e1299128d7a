SELECT event_date, column_name, count(*) AS row_count, count(*) FILTER (item = '') AS empty_rows,
       count(DISTINCT nullif(item, '')) AS distinct_values, max(length(item))::INT AS max_length
FROM ad_events
UNPIVOT (item FOR column_name IN (event_id, campaign_id, line_item_id, creative_id, advertiser_id, publisher_domain,
                                  placement_type, device_type, geo_country, user_id))
GROUP BY ALL
