-- uses: strict_payloads
SELECT devname, arrival_ts, max(seq) AS seq, arg_max(datastring, seq) AS datastring,
       make_timestamp(epoch_us(arrival_ts))::DATE AS arrival_date
FROM feed SEMI JOIN strict_payloads USING (datastring)
WHERE devname IS NOT NULL
GROUP BY devname, arrival_ts
