-- uses: flatten_metrics
SELECT devname, sensorname, metric, coalesce(unit, '') AS unit, arrival_ts AS ts,
       arg_max(value, pos)::VARCHAR::DOUBLE AS value
FROM flatten_metrics
WHERE sensorname IS NOT NULL AND metric IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
