SELECT event_type, count(*) AS events,
       coalesce(event_type, '') IN ('impression', 'click', 'win', 'conversion', 'video_start', 'video_complete')
           AS passes
FROM decoded_events GROUP BY event_type
