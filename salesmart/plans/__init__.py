"""Lazy query plans that build dimensions and sales from source rows. Nothing here writes data."""
