"""Incremental and streaming maintenance of the stored price and metrics tables."""
