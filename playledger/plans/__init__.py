"""Batch jobs that read inputs or stored tables, apply operators and write to the warehouse."""
