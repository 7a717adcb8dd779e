"""Statistics, quality checks and audit counts, each aggregating a DataFrame into a small table."""
