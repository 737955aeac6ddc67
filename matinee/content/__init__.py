"""Content-based recommendation: genre profiles, ranked recommendations and score diagnostics."""
