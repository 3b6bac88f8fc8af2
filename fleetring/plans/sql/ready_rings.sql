-- The devices that have a cursor and a usable ring size.
SELECT devid, devname, numrows, interval_s, rrcid, rrid AS cursor_rrid, updatetime AS cursor_time
FROM devices JOIN device_metadata USING (devid) JOIN ring_cursors USING (devid)
WHERE numrows >= 1 AND interval_s >= 1
QUALIFY rrcid = min(rrcid) OVER (PARTITION BY devid)
