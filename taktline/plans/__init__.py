"""Predefined jobs: functions that take ``(spark, data_dir)``, read a directory of Parquet tables and return a result.

Each job that can be expressed in SQL has a reference DuckDB query, written for clarity rather than scale. The query
documents the job, and the tests check that both return the same result.
"""

from datetime import date

# Default as-of date for these jobs: the first day after the 2023 production year.
REPORTING_DAY = date(2024, 1, 1)

# Badge ids of the plant's shared terminals, which employee-level jobs exclude by default.
SHARED_BADGES = ("000-700700",)
