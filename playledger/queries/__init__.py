"""Predefined queries that run every job and report against a folder of Parquet tables.

Each function takes a SparkSession and the folder, and returns a DataFrame. Jobs write to their
own scratch warehouse, so the input folder is never modified. Dates and games are configured in
``study``; call the underlying job or report directly to use other values.

The ``.sql`` file named after a query is an independent reference implementation for DuckDB.
"""
