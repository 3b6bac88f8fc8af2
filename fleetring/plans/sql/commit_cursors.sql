-- uses: assign_slots
WITH moves AS (
    SELECT rrcid, arg_max(rrid, tick) AS new_rrid, max(arrival_ts) AS new_time, count(*) AS n, sum(step) AS steps
    FROM assign_slots JOIN ready_rings USING (devid)
    GROUP BY rrcid
)
SELECT rrcid, devid, coalesce(new_rrid, rrid) AS rrid, coalesce(new_time, updatetime) AS updatetime,
       coalesce(n, 0) AS n_readings, coalesce(steps, 0)::BIGINT AS slots_advanced
FROM ring_cursors LEFT JOIN moves USING (rrcid)
