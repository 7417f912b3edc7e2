"""Models trained on the integrated data."""
