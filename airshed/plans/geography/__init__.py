"""Geospatial jobs based on the distance between locations."""
