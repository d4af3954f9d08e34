"""ML models trained on historical ride and food data: fares, delivery times, complaints, zones, recommendations."""
