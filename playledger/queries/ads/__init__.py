"""Queries about ad reports and spend."""
