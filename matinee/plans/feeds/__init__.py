"""Ingest the paginated film API into the raw extract and track changes across crawls."""
