"""Column expressions for numbers, text and state file fields."""
