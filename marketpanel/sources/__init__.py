"""Readers and writers of landed data, payloads, CSV files and stored tables."""
