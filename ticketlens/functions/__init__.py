"""Column expressions and reusable building blocks."""
