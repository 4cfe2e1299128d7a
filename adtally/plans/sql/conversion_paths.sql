WITH steps AS (
    SELECT campaign_id, user_id, event_time, placement_type
    FROM ad_events
    JOIN (SELECT campaign_id, user_id, min(event_time) AS converted_at
          FROM ad_events WHERE is_conversion = 1 AND user_id <> '' GROUP BY ALL) USING (campaign_id, user_id)
    WHERE is_impression = 1 AND event_time <= converted_at
    QUALIFY placement_type IS DISTINCT FROM
            lag(placement_type) OVER (PARTITION BY campaign_id, user_id ORDER BY event_time, placement_type)
), paths AS (
    SELECT campaign_id, string_agg(placement_type, ' > ' ORDER BY event_time, placement_type) AS path_text
    FROM steps GROUP BY campaign_id, user_id
)
SELECT campaign_id, (row_number() OVER (PARTITION BY campaign_id ORDER BY count(*) DESC, path_text))::INT AS path_rank,
       path_text, count(*) AS converters
FROM paths GROUP BY campaign_id, path_text QUALIFY path_rank <= 10
