"""Standard reports and dashboard panels over the star schema of movies, users and sessions."""
