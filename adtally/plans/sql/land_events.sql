SELECT * EXCLUDE (partition_id, record_offset, payload, reason) FROM ${judged_records} WHERE reason IS NULL
