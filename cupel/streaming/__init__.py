"""Triggered streaming queries that incrementally refresh tables with newly arrived rows."""
