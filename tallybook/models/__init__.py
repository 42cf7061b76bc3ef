"""Models trained on the impression records and the running totals."""
