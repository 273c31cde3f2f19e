"""Underwriting features from mobile-app telemetry, computed on Spark."""

__version__ = "0.1.0"
