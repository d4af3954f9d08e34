"""Data sources and sinks: stored tables, the catalog, CSV directories, topics and scratch storage."""
