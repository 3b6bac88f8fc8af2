WITH sized AS (
    SELECT *, retention_h::HUGEINT * 3600 // greatest(interval_s, 1) AS slots,
           CASE WHEN serialnum IS NULL OR devname IS NULL OR interval_s IS NULL OR retention_h IS NULL
                    THEN 'incomplete'
                WHEN interval_s < 1 OR slots NOT BETWEEN 1 AND 2147483647 THEN 'bad_capacity' END AS fault
    FROM device_requests
), accepted AS (
    SELECT request_id, slots::INTEGER AS numrows, 1 AS rrid, requested_ts AS updatetime,
           row_number() OVER (ORDER BY request_id) AS k
    FROM sized ANTI JOIN devices USING (devname)
    WHERE request_id IN (SELECT min(request_id) FROM sized WHERE fault IS NULL GROUP BY devname)
)
SELECT request_id, devname, coalesce(fault, if(k IS NULL, 'duplicate', 'registered')) AS outcome,
       k + (SELECT coalesce(max(devid), 0) FROM devices) AS devid,
       k + (SELECT coalesce(max(dmid), 0) FROM device_metadata) AS dmid,
       k + (SELECT coalesce(max(rrcid), 0) FROM ring_cursors) AS rrcid,
       numrows, rrid, updatetime
FROM sized LEFT JOIN accepted USING (request_id)
