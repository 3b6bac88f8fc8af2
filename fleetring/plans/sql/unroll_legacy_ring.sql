SELECT DISTINCT
    c.updatetime + to_seconds(
        CASE WHEN s.rrid <= c.rrid THEN (s.rrid::BIGINT - c.rrid) * 10
             ELSE (s.rrid::BIGINT - c.rrid - numrows) * interval_s END
    ) AS updatetime,
    datastring,
    devname
FROM ring_slots s JOIN ring_cursors c USING (devid) JOIN device_metadata USING (devid) JOIN devices USING (devid)
WHERE s.rrid IS NOT NULL AND datastring IS NOT NULL
