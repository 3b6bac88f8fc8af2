-- uses: decode_flags
SELECT devname, state, ts, if(active = 1, 'rising', 'falling') AS edge, status, lag(ts) OVER flags AS previous_ts
FROM decode_flags
WINDOW flags AS (PARTITION BY devname, state ORDER BY ts)
QUALIFY active <> lag(active) OVER flags
