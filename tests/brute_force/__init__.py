"""Pure-Python reference implementations of every plan, used to verify the Spark jobs.

Nothing here shares code with the library. Input rows are dicts, output rows are tuples,
and timestamps are microseconds since the epoch.
"""
