"""Column expressions for exact arithmetic, date calculations and text handling."""
