"""Descriptive reports and alerts. Each takes a ``Plant`` and returns a DataFrame.

Unless a report says otherwise, duplicate log rows are counted, unfinished rows count as not on time, comparisons and
ranks use unrounded values, and output values are rounded to two decimal places.
"""
