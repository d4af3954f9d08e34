"""Write Structured Streaming queries to tables with exactly-once semantics and checkpoint recovery."""
