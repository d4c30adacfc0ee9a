"""Column expressions used by the parsers and queries."""
