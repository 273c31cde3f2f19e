"""Readers and writers for telemetry, documents, target lists, addresses and stored tables."""
