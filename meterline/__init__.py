"""Spark usage warehouse for a mobile operator: flow logs enriched with quota records."""
