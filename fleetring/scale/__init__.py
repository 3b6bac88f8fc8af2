"""Joins, windows and statistics that stay parallel under heavy key skew."""
