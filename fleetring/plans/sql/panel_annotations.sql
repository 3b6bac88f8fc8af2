-- uses: pair_edges
SELECT panel_id, state, start_time, end_time, status,
       greatest(start_time, from_ts) AS shown_from, least(end_time, to_ts) AS shown_to
FROM panel_requests JOIN pair_edges USING (devname)
WHERE from_ts < to_ts AND start_time < to_ts AND (end_time IS NULL OR end_time > from_ts)
