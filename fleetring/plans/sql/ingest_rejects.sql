-- uses: feed_verdicts
SELECT seq, devname, datastring, arrival_ts, devid, reason FROM feed_verdicts WHERE reason IS NOT NULL
