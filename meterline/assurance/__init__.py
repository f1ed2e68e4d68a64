"""Revenue assurance: unmatched rows, join fan-out, and discrepancies between traffic and charging."""
