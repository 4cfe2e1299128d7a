SELECT arrival_date, event_date, (arrival_date - event_date)::INT AS days_late, count(*) AS event_rows,
       sum(revenue_usd::DECIMAL(18, 6))::DOUBLE AS spend_usd, count(*) FILTER (delay > 3600) AS over_one_hour,
       count(*) FILTER (delay < 0) AS from_future, max(delay) AS max_delay_seconds
FROM (
    SELECT *, timezone('UTC', received_at)::DATE AS arrival_date,
           (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay
    FROM ${received_facts})
GROUP BY ALL
