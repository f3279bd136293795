"""Structured Streaming jobs. Each ``run_*`` function starts a query with a
checkpoint so it can stop and resume; ``*_final`` helpers drain a folder of
input with ``availableNow`` and return the resulting table."""
