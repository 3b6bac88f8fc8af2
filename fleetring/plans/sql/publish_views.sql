-- uses: metrics_view, status_events
SELECT devname,
       count(*) AS n_readings,
       min(updatetime) AS first_time,
       max(updatetime) AS last_time,
       (SELECT count(*) FROM metrics_view m WHERE m.devname = h.devname) AS n_measurements,
       (SELECT count(value) FROM metrics_view m WHERE m.devname = h.devname) AS n_values,
       (SELECT count(*) FROM status_events e WHERE e.devname = h.devname) AS n_events,
       (SELECT count(*) FROM status_events e WHERE e.devname = h.devname AND end_time IS NULL) AS n_open
FROM unroll_ring h
WHERE devname IS NOT NULL
GROUP BY devname
