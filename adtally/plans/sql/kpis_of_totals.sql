-- The report columns for the enclosing query's totals t. printf rounds a double's exact binary value.
SELECT t.impressions, t.clicks, t.wins, t.conversions,
       printf('%.4f', t.spend::DOUBLE)::DOUBLE AS spend_usd,
       printf('%.4f', if(t.impressions = 0, 0, t.clicks / t.impressions))::DOUBLE AS ctr,
       printf('%.4f', if(t.clicks = 0, 0, t.conversions / t.clicks))::DOUBLE AS cvr,
       printf('%.4f', if(t.clicks = 0, 0, t.spend::DOUBLE / t.clicks))::DOUBLE AS cpc_usd,
       printf('%.4f', if(t.conversions = 0, 0, t.spend::DOUBLE / t.conversions))::DOUBLE AS cpa_usd,
       printf('%.4f', if(t.impressions = 0, 0, t.wins / t.impressions))::DOUBLE AS win_rate
