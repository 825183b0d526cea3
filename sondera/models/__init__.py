"""Statistical models over clean survey responses."""
