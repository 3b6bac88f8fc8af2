-- The distinct payloads that are strict JSON. DuckDB would also take NaN, infinity and trailing commas.
SELECT datastring, try_cast(datastring AS JSON) AS payload
FROM (SELECT datastring FROM feed UNION SELECT datastring FROM ring_slots)
WHERE json_valid(datastring)
  AND NOT regexp_matches(regexp_replace(datastring, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
