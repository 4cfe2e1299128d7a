SELECT * EXCLUDE (received_at) FROM ${received_facts} version
QUALIFY event_id = '' OR row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC, version DESC) = 1
