"""Models trained on watch sessions and the film catalogue."""
