"""Domain-agnostic DataFrame operators. Each stays parallel under key skew."""
