"""Column expressions for parsing, deriving and comparing values."""
