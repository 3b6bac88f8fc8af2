-- uses: status_edges
SELECT devname, state, ts AS start_time, end_time, coalesce(end_time, last_ts) AS until_time,
       '0x' || lower(hex(status)) AS status
FROM (FROM status_edges WHERE edge = 'rising')
JOIN (SELECT devname, max(arrival_ts) AS last_ts FROM reading_log GROUP BY devname) USING (devname)
ASOF LEFT JOIN (SELECT devname AS name, state AS ended, ts AS end_time FROM status_edges WHERE edge = 'falling')
    ON devname = name AND state = ended AND ts < end_time
