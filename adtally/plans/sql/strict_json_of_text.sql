-- The enclosing query's json_text as doc, if it is strict JSON. DuckDB alone would also take
-- bare NaN, trailing commas and repeated keys.
SELECT CASE WHEN json_valid(json_text) THEN
       CASE WHEN NOT regexp_matches(regexp_replace(json_text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
             AND len(list_filter(list_append(json_keys(json_text, '$..*'), json_keys(json_text)),
                                 lambda names: len(names) <> len(list_distinct(names)))) = 0
            THEN json_text::JSON END END AS doc
