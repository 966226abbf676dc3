"""Data mining on the source tables: market basket analysis and customer entity resolution."""
