"""Warehouse ingestion: loads, merges and data quality audits. Every job is safe to interrupt and rerun."""
