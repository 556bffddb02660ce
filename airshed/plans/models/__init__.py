"""Machine learning jobs trained on sensor readings."""
