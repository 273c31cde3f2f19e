"""Models trained on the features."""
