SELECT * FROM ${land_events}
