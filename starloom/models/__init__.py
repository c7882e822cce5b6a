"""Models trained on warehouse data. Each supports evaluation on held-out data."""
