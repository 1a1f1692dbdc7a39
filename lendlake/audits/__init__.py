"""Data quality checks for missing, duplicate, late and anomalous rows in inputs and tables."""
