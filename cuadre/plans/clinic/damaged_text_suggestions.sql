-- The most frequent sound name that each damaged name could have come from.
WITH pool AS (
    SELECT name, count(*) AS occurrences, contains(name, chr(65533)) AS is_damaged
    FROM (SELECT unnest([pnombre, snombre, apaterno, amaterno]) AS name FROM persona)
    GROUP BY name
)
SELECT d.name AS damaged_value, d.occurrences, count(s.name) AS candidates,
       first(s.name ORDER BY s.occurrences DESC, s.name) AS suggestion,
       coalesce(max(s.occurrences), 0) AS support
FROM (FROM pool WHERE is_damaged) d
LEFT JOIN (FROM pool WHERE NOT is_damaged AND strlen(name) > length(name)) s
    ON length(s.name) = length(d.name)
   AND regexp_full_match(s.name, replace(regexp_escape(d.name), chr(65533), '[^\x00-\x7F]'))
GROUP BY d.name, d.occurrences
