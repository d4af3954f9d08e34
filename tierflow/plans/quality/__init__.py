"""Data quality checks, quarantine tables and profiling for the ride and food services."""
