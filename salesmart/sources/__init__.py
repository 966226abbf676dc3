"""Schemas, landing tables and CSV I/O for the shop's four sources."""
