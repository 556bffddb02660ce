"""Data quality checks and repairs for sensor readings."""
