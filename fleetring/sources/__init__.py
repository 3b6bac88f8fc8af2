"""Readers and writers for input tables, text lines, the transactional catalog and the ring store."""
