"""Operational reports on the warehouse: load lineage, run health and cluster usage."""
