SELECT topic, partition_id, sum(n)::BIGINT AS records, coalesce(sum(bytes), 0)::BIGINT AS payload_bytes,
       sum(n) / sum(sum(n)) OVER (PARTITION BY topic) AS topic_share,
       coalesce(sum(n) FILTER (record_key IS NULL), 0)::BIGINT AS keyless_records, count(record_key) AS distinct_keys,
       first(record_key ORDER BY n DESC, record_key) FILTER (record_key IS NOT NULL) AS top_key,
       coalesce(max(n) FILTER (record_key IS NOT NULL), 0) AS top_key_records
FROM (SELECT topic, partition_id, record_key, count(*) AS n, sum(strlen(payload)) AS bytes
      FROM topic_records GROUP BY ALL)
GROUP BY topic, partition_id
