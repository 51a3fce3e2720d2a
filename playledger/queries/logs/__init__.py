"""Queries about the raw server logs."""
