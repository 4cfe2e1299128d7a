SELECT publisher_domain, placement_type, count(*) AS priced_wins, avg(clearing_price_cpm) AS mean_cpm,
       list_sort(list(clearing_price_cpm))[(count(*) + 1) // 2] AS median_cpm,
       list_sort(list(clearing_price_cpm))[(9 * count(*) + 9) // 10] AS p90_cpm,
       coalesce(sum(clearing_price_cpm) FILTER (bid_price_cpm > 0) / sum(bid_price_cpm) FILTER (bid_price_cpm > 0), 0)
           AS paid_to_bid,
       count(*) FILTER (bid_price_cpm > 0 AND clearing_price_cpm > bid_price_cpm) AS above_bid
FROM ad_events WHERE is_win = 1 AND clearing_price_cpm > 0 GROUP BY ALL
