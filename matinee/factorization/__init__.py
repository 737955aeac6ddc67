"""Collaborative filtering: rating biases, biased matrix factorization, and their cross-validation."""
