"""Approximate queries backed by small, mergeable sketches."""
