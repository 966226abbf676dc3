"""A retail sales warehouse on Spark: ETL, data quality checks, reports, streaming and models."""
