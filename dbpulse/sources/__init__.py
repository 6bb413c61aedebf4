"""Readers of raw telemetry tables and writers of landed tables."""
