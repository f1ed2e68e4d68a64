"""Load jobs: staging, hourly enrichment, daily union and rollup, repairs, and the control and audit tables."""
