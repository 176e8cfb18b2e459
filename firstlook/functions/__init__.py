"""Column expressions and small array helpers that run on executors."""
