"""Column expressions: text cleaning, weights, distances and report formats."""
