SELECT topic, partition_id, record_offset, appended_at, record_key, payload FROM topic_records WHERE topic = 'ad-events'
