"""Machine learning models trained on historical flight and ticket data."""
