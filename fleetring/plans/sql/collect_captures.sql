WITH pieces AS (
    SELECT capture_id, coalesce(nullif(devname, ''), 'default') AS devname, len(parts) AS n_parts,
           unnest(parts) AS record, generate_subscripts(parts, 1) AS part_no
    FROM (SELECT *, regexp_split_to_array(raw_text, '[\r\n]') AS parts FROM captures)
)
SELECT capture_id,
       (row_number() OVER (PARTITION BY capture_id ORDER BY part_no))::INTEGER AS record_no,
       devname,
       strlen(record)::INTEGER AS n_bytes,
       CASE WHEN n_bytes > 10239 THEN 'oversized' WHEN part_no = n_parts THEN 'unterminated' ELSE 'ok' END
           AS outcome,
       CASE WHEN outcome = 'ok' THEN record || chr(9) || devname END AS feed_line
FROM pieces
WHERE record <> ''
