"""Data quality checks that report the source data a load would reject, default or duplicate."""
