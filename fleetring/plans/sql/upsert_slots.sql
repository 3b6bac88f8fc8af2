WITH winners AS (
    SELECT devid, rrid, max(write_id) AS write_id, arg_max(datastring, write_id) AS written
    FROM slot_writes
    WHERE datastring IS NOT NULL
    GROUP BY devid, rrid
)
SELECT devid, rrid, coalesce(written, datastring) AS datastring, write_id
FROM ring_slots LEFT JOIN winners USING (devid, rrid)
