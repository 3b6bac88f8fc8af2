-- A stored payload stays unless some reading lands on its slot or steps over it.
-- uses: apply_retention
SELECT devid, rrid, datastring FROM apply_retention
UNION
SELECT devid, rrid, datastring
FROM ring_slots s JOIN ready_rings USING (devid)
WHERE datastring IS NOT NULL AND rrid BETWEEN 1 AND numrows AND NOT EXISTS (
    FROM assign_slots a
    WHERE a.devid = s.devid AND (a.rrid::BIGINT - s.rrid + numrows) % numrows < greatest(a.step, 1)
)
