"""Column expressions and row-selection helpers shared by the jobs."""
