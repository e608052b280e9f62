"""Streaming jobs that incrementally update stored tables as sessions or feed pages arrive.

Late rows and duplicates are handled correctly however late they arrive. That rules out a watermark,
and without one Spark's state store would grow without bound. State is therefore kept in tables, to
which each micro-batch appends only its changes. Results are independent of arrival order, batch
boundaries and restarts.
"""
