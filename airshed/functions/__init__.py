"""Column expressions for UTC dates and times, error-tolerant parsing, derived measures and AQI scales."""
