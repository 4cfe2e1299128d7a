SELECT campaign_id, spend_usd, wins, printf('%.4f', if(wins = 0, 0, spend_usd / wins))::DOUBLE AS ratio
FROM ${totals_from_events}
