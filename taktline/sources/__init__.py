"""Data sources and storage: schemas, Parquet tables and staged CSV files."""
