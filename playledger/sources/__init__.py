"""Readers for landed data, and the warehouse tables that jobs write to."""
