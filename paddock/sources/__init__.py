"""Scans, landing jobs and sinks for the raw session exports."""
