"""Spark pipelines for mobile game ad spend, user registry and player activity tables."""

__version__ = "0.1.0"
