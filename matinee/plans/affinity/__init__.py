"""Film and viewer affinity analyses based on co-viewing and viewing order."""
