"""Table-level operators: top N, surrogate keys, dimensions, facts and time series."""
