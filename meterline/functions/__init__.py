"""Column expressions and hour arithmetic shared by all jobs."""
