SELECT * FROM ${compact_daily}
