"""Profiling, validation, encoding, splitting, screening, dimensionality reduction and evaluation of cohorts."""
