"""Playback analytics: session duration, concurrency and resumption after abandonment."""
