-- The three amounts of the enclosing query's JSON event, and how many were sent but are no finite number.
SELECT max(amount) FILTER (field = 'bid_price_cpm') AS bid_price_cpm,
       max(amount) FILTER (field = 'clearing_price_cpm') AS clearing_price_cpm,
       max(amount) FILTER (field = 'conversion_value_usd') AS conversion_value_usd,
       count(*) FILTER (amount IS NULL AND spelling <> '') AS unusable_amounts,
       count(*) FILTER (spelling = '') AS blank_amounts
FROM (
    SELECT field, event ->> field AS spelling,
           CASE WHEN json_type(event, field) = 'BOOLEAN' THEN (spelling = 'true')::DOUBLE
                WHEN regexp_full_match(spelling, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(try_cast(spelling AS DOUBLE)) THEN spelling::DOUBLE END AS amount
    FROM (VALUES ('bid_price_cpm'), ('clearing_price_cpm'), ('conversion_value_usd')) fields(field))
