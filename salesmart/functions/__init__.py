"""Column expressions for money, calendar and channels."""
