"""Parquet storage: scratch tables for intermediate results and stores for published output."""
