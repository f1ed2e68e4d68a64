"""Data quality for the raw tables: column checks, quarantine, completeness, duplicate detection and profiling."""
