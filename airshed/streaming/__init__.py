"""Structured Streaming: the application, materialized views, and the jobs that run them."""
