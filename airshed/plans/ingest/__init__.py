"""Ingestion jobs that discover sensors to poll and convert their landed pages to raw events."""
