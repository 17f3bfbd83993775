"""Edit-feed processing: captured feed logs, change messages, entity matching, window alerts.

The parsing, matching and windowing functions take and return DataFrames and work on batch and
streaming frames alike; ``jobs`` wires them into Structured Streaming queries with sinks and
checkpoints.
"""
