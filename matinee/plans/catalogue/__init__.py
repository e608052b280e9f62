"""Clean the raw extract into the film dimension and profile the result."""
