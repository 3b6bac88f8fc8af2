-- Each distinct feed row with its ring, and the reason for refusing it, if any.
-- uses: ready_rings, strict_payloads
SELECT seq, f.devname, datastring, arrival_ts, devid, numrows, interval_s, rrcid, cursor_rrid, cursor_time,
       CASE WHEN datastring IS NULL THEN 'null_payload'
            WHEN payload IS NULL THEN 'invalid_json'
            WHEN devid IS NULL THEN 'unknown_device'
            WHEN rrcid IS NULL THEN 'not_ready'
            WHEN arrival_ts < cursor_time THEN 'late' END AS reason
FROM (SELECT DISTINCT * FROM feed) f
LEFT JOIN strict_payloads USING (datastring)
LEFT JOIN (SELECT devname, min(devid) AS devid FROM devices GROUP BY devname) USING (devname)
LEFT JOIN ready_rings USING (devid)
