"""Data quality checks for source deliveries, load results and records silently dropped from reports."""
