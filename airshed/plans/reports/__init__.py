"""Air-quality metrics and reporting tables for analysts."""
