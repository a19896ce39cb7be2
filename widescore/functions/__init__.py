"""Helpers for Spark column expressions and Arrow array conversions."""
