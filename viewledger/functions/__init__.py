"""Column expressions for strict text and JSON parsing, measures and timestamps."""
