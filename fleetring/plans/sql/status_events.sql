-- uses: unroll_ring, payload_flags
WITH changes AS (
    SELECT devname, state, updatetime AS ts, status, active
    FROM unroll_ring JOIN payload_flags USING (datastring)
    WHERE devname IS NOT NULL
    QUALIFY active <> lag(active) OVER (PARTITION BY devname, state ORDER BY updatetime, status, active)
)
SELECT DISTINCT
    state, rise.ts AS start_time, fall.ts AS end_time, '0x' || lower(hex(rise.status)) AS status, devname
FROM (FROM changes WHERE active = 1) rise
ASOF LEFT JOIN (SELECT devname AS name, state AS ended, ts FROM changes WHERE active = 0) fall
    ON devname = name AND state = ended AND rise.ts < fall.ts
