"""Column expressions for text cleaning, blocking keys, field comparisons and CSV records."""
