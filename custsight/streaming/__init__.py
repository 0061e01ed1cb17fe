"""Structured Streaming jobs: upload ingest and purchase-log rollups.

Each job reads its source folder incrementally and keeps progress (and, where
needed, seen keys) in a checkpoint.  Every micro-batch writes its own partial
result, and reading a table combines them, so restarts neither lose nor double
count rows.
"""
