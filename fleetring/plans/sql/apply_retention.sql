-- uses: assign_slots
SELECT seq, devid, tick, rrid, arrival_ts,
       max(arrival_ts) OVER ring - to_seconds((max(tick) OVER ring - tick) * interval_s) AS updatetime,
       datastring
FROM assign_slots JOIN feed_verdicts USING (seq, devid, arrival_ts)
WINDOW ring AS (PARTITION BY devid)
QUALIFY tick > max(tick) OVER ring - numrows
    AND row_number() OVER (PARTITION BY devid, tick ORDER BY arrival_ts DESC, seq DESC) = 1
