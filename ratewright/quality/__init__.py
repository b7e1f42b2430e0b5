"""Data quality tests, blocking checks and raw table profiling."""
