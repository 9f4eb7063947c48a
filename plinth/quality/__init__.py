"""Data quality checks for constraints that Parquet cannot enforce, and for suspicious records."""
