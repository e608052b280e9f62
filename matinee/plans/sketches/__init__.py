"""Approximate aggregations using mergeable, fixed-size sketches."""
