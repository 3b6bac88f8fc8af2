-- uses: reading_log, payload_measurements
SELECT seq, pos, devname, arrival_ts, sensorname, metric, timemillis, value, unit
FROM reading_log JOIN payload_measurements USING (datastring)
