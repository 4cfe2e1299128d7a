-- The instant and written day of the enclosing query's time_text; nulls if it is not accepted.
SELECT CASE WHEN ok THEN make_timestamptz(
           epoch_us(written::TIMESTAMP)
           + ((hh * 60 + mm - zone_sign * (zh * 60 + zm)) * 60 + ss) * 1000000
           + rpad(fraction, 6, '0')::BIGINT) END AS parsed_time,
       CASE WHEN ok THEN written END AS parsed_date
FROM (
    SELECT *, year(written) >= 1 AND hh < 24 AND mm < 60 AND ss < 60 AND zm < 60 AND zh * 60 + zm <= 1080 AS ok
    FROM (
        SELECT try_cast(p.d AS DATE) AS written, ('0' || p.hh)::BIGINT AS hh, ('0' || p.mm)::BIGINT AS mm,
               ('0' || p.ss)::BIGINT AS ss, p.fraction, if(p.sign = '-', -1, 1) AS zone_sign,
               ('0' || p.zh)::BIGINT AS zh, ('0' || p.zm)::BIGINT AS zm
        FROM (SELECT regexp_extract(
            time_text,
            '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d+))?)?(?:Z|([+-])(\d\d)(?::?(\d\d))?)?)?$',
            ['d', 'hh', 'mm', 'ss', 'fraction', 'sign', 'zh', 'zm']) AS p)))
