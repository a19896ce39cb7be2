"""Classifier training, cross-validation, and fitted models for scoring new individuals."""
