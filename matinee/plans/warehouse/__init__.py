"""Prepare, load and update the warehouse tables."""
