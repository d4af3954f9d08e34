"""PySpark medallion (bronze, silver, gold) pipelines for a ride-hailing service and a food delivery service."""

__version__ = "0.1.0"
