"""Evaluate and compare the recommenders."""
