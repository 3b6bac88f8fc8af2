-- uses: ready_rings
SELECT DISTINCT
    cursor_time - to_seconds(((cursor_rrid::BIGINT - rrid) % numrows + numrows) % numrows * interval_s)
        AS updatetime,
    datastring,
    devname
FROM ring_slots JOIN ready_rings USING (devid)
WHERE datastring IS NOT NULL AND rrid BETWEEN 1 AND numrows
