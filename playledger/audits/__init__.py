"""Data quality checks for inputs and stored tables. Each returns its findings as a DataFrame."""
