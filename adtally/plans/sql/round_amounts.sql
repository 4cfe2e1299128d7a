SELECT campaign_id, spend_usd AS exact_spend_usd, printf('%.4f', spend_usd)::DOUBLE AS spend_usd
FROM ${totals_from_events}
