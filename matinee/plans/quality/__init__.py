"""Data quality checks and profiling to identify problems before loading."""
