-- uses: unroll_ring, payload_measurements
SELECT devname, updatetime, sensorname, metric, timemillis, value, unit
FROM unroll_ring JOIN payload_measurements USING (datastring)
