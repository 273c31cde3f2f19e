"""Audit and profiling reports on the input data and how the feature run processes it."""
