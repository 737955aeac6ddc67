"""Spark runtime utilities used by all jobs: session setup, shared storage and task sizing."""
