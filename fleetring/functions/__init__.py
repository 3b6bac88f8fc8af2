"""Column expressions for integer, time and slot arithmetic, and for JSON parsing."""
