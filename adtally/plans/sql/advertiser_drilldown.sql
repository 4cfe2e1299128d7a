WITH nodes AS (
    SELECT (4 - bit_count(grouping(advertiser_id, campaign_id, line_item_id, creative_id)))::INT AS depth,
           advertiser_id, campaign_id, line_item_id, creative_id,
           sum(COLUMNS('^(impressions|clicks|wins|conversions)$'))::BIGINT, sum(spend)::DOUBLE AS spend_usd
    FROM ${measured_facts} GROUP BY ROLLUP (advertiser_id, campaign_id, line_item_id, creative_id) HAVING count(*) > 0
), placed AS (
    SELECT *, list_slice([advertiser_id, campaign_id, line_item_id, creative_id], 1, depth) AS place FROM nodes
)
SELECT child.* EXCLUDE (place), if(parent.spend_usd = 0, 0, child.spend_usd / parent.spend_usd) AS parent_spend_share
FROM placed child
LEFT JOIN placed parent ON parent.depth = child.depth - 1 AND parent.place = array_pop_back(child.place)
