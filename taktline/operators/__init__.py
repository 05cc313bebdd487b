"""Reusable, skew-tolerant DataFrame operators: aggregations, joins, filters, rankings and graph algorithms."""
