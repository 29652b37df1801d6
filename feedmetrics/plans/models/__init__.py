"""Models trained on the store records."""
