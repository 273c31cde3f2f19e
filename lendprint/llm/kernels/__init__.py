"""Routines that run inside tasks, each on a slice of rows whose size the calling operator has bounded."""
