"""Semantic layer: named dimensions, facts and metrics for the Python API, and named views for read-only SQL."""
