"""Batch entry points that modify stored tables. Each commits once and is idempotent."""
