"""Batch jobs that clean, average and decode archived data."""
