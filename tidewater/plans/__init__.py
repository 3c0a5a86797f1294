"""Curation plans: one module per monitoring programme plus the combined jobs."""
