-- uses: feed_verdicts
WITH waits AS (
    SELECT *, epoch_us(arrival_ts) - epoch_us(coalesce(lag(arrival_ts) OVER arrivals, cursor_time)) AS waited_us
    FROM feed_verdicts
    WHERE reason IS NULL
    WINDOW arrivals AS (PARTITION BY devid ORDER BY arrival_ts, seq)
), steps AS (
    SELECT *, (waited_us + interval_s * 500000::BIGINT) // (interval_s * 1000000::BIGINT) AS step FROM waits
), ticks AS (
    SELECT *, (cursor_rrid - 1 + sum(step) OVER (PARTITION BY devid ORDER BY arrival_ts, seq))::BIGINT AS tick
    FROM steps
)
SELECT seq, devid, arrival_ts, step, tick, ((tick % numrows + numrows) % numrows + 1)::INTEGER AS rrid FROM ticks
