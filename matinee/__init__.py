"""Movie recommendation analytics on Spark: features, content and text recommenders, and rating models."""

__version__ = "0.1.0"
