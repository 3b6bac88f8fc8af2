-- The measurements in each payload. A value that should be a list but isn't counts as its one element.
-- uses: strict_payloads
WITH roots AS (
    SELECT datastring, if(json_type(payload) = 'ARRAY', payload -> '$[*]', [payload]) AS list
    FROM strict_payloads
), sensors AS (
    SELECT datastring, flatten([
        if(json_type(output) = 'ARRAY', output -> '$[*]', [output])
        FOR output IN [json_extract(root, '$.output') FOR root IN list] IF output IS NOT NULL
    ]) AS list
    FROM roots
), items AS (
    SELECT datastring, flatten([
        [
            {'sensor': sensor ->> '$.sensor', 'item': item}
            FOR item IN if(json_type(sensor, '$.data') = 'ARRAY',
                           json_extract(sensor, '$.data[*]'), [json_extract(sensor, '$.data')])
        ]
        FOR sensor IN list IF json_exists(sensor, '$.data')
    ]) AS list
    FROM sensors
), numbered AS (
    SELECT datastring, generate_subscripts(list, 1)::INTEGER AS pos, unnest(list, max_depth := 2) FROM items
)
SELECT datastring,
       pos,
       sensor AS sensorname,
       item ->> '$.name' AS metric,
       try_cast(regexp_extract(item ->> '$.timemillis', '^-?\d+$') AS BIGINT) AS timemillis,
       try_cast(item ->> '$.value' AS DECIMAL(38, 12)) AS value,
       item ->> '$.unit' AS unit
FROM numbered
