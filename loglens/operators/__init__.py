"""DataFrame operators: cleaning, profiling and screening, metrics,
bounded-memory sketches, and line-level quality checks."""
