SELECT * EXCLUDE (appended_at, payload, event, unusable_amounts) FROM ${decoded_records}
