"""Models trained on usage data. Rows are pre-aggregated in Spark, so training never iterates over raw flows."""
