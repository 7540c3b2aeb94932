"""Training, persistence, inference and explainability for AQI models."""
