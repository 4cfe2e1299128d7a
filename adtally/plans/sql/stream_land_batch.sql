SELECT 0::BIGINT AS batch_no, count(*) AS records_read, count(*) - count(reason) AS written, written AS table_total
FROM ${judged_records} HAVING count(*) > 0
