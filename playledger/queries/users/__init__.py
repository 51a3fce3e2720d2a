"""Queries about the registry and the activity table."""
