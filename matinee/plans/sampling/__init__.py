"""Reproducible assignments, comparison samples and masking for shared data."""
