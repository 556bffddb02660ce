"""Batch jobs that maintain and read the serving store of one-minute averages."""
