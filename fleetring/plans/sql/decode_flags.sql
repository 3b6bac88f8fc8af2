-- uses: reading_log, payload_flags
SELECT devname, arrival_ts AS ts, state, mask, status, active FROM reading_log JOIN payload_flags USING (datastring)
