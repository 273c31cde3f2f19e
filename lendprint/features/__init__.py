"""Feature blocks. Each aggregates prepared events to one row per user."""
