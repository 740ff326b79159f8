"""Readers and writers: source tables, message logs and the current-state target."""
