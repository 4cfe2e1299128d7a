WITH outcomes AS (SELECT coalesce(reason, 'written') AS outcome FROM ${judged_records})
SELECT names.outcome, count(outcomes.outcome) AS records, (SELECT count(*) FROM outcomes) AS records_read,
       (SELECT count(*) FROM outcomes WHERE outcome = 'written') AS table_total
FROM (VALUES ('written'), ('malformed_json'), ('unknown_event_type'), ('missing_campaign'), ('bad_timestamp'),
             ('bad_number')) names(outcome)
LEFT JOIN outcomes USING (outcome)
GROUP BY names.outcome
